"""Graph operators implemented as DataFrame transformations.

`edges` is always a DataFrame with non-null `src` and `dst` columns of the same type, string or
integer. Parallel edges and self-loops are counted unless an operator states otherwise. Use
`graph.screen_edges` to build such a DataFrame from any table.
"""
