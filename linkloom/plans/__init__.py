"""Query plan helpers shared by the operators: iteration, hot-key salting and distributed sorting."""
