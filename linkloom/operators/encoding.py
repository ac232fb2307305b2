"""Dictionary encoding of vertex ids as dense integers to reduce shuffle and cache sizes."""

from pyspark.sql import DataFrame

from linkloom.operators.graph import vertices
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import lookup_endpoints


def build_id_dictionary(edges: DataFrame) -> DataFrame:
    """Map each vertex `id` to a consecutive zero-based code `no`, in ascending id order."""
    return number_rows(vertices(edges), ["id"], "no")


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the ids in `src` and `dst` with their integer codes."""
    edges_with_codes = lookup_endpoints(edges.select("src", "dst"), dictionary)
    return edges_with_codes.selectExpr("src_no AS src", "dst_no AS dst")


def decode_edges(encoded_edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Restore the original ids in `src` and `dst`, keeping the codes as `src_no` and `dst_no`."""
    edges_with_ids = lookup_endpoints(
        encoded_edges, dictionary.selectExpr("no AS id", "id AS name")
    )
    return edges_with_ids.selectExpr(
        "src_name AS src", "dst_name AS dst", "src AS src_no", "dst AS dst_no"
    )
