"""Models based only on link structure, with distributed training and inference."""
