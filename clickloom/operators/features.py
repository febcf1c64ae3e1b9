"""Build sparse features. A row has at most one active slot per feature; a null slot is inactive."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.numeric import (
    bucket_index,
    cross_bucket,
    geometric_boundaries,
    id_slot,
)
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    split_codegen_stage,
    with_expressions,
)
from clickloom.spec import (
    MISSING_NUMBER,
    FeatureSpec,
    cross_name,
    id_column,
    slot_column,
)


def bucketize(
    rows: DataFrame,
    columns: Sequence[str],
    boundaries: int | Sequence[float | Fraction] = 4,
) -> DataFrame:
    """Add each numeric column's bucket index as its slot, treating missing values as -1.

    ``boundaries`` is either a list of boundaries or the number of geometric boundaries to use.
    """
    if isinstance(boundaries, int):
        boundaries = geometric_boundaries(boundaries)
    return with_expressions(
        rows,
        {
            slot_column(name): bucket_index(
                f"coalesce({quote_identifier(name)}, {MISSING_NUMBER})", boundaries
            )
            for name in columns
        },
    )


def assign_id_slots(
    rows: DataFrame, columns: Sequence[str], id_space: int = 10_000
) -> DataFrame:
    """Add each categorical column's slot by mapping its ``<name>_id`` into the fixed id space."""
    return with_expressions(
        rows,
        {
            slot_column(name): id_slot(quote_identifier(id_column(name)), id_space)
            for name in columns
        },
    )


def cross_features(slots_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add each feature cross's slot by hashing its input slots. Inputs may be earlier crosses."""
    pending_exprs: dict[str, str] = {}
    for cross in spec.crosses:
        input_columns = [spec.slot_columns[position - 1] for position in cross]
        if pending_exprs.keys() & input_columns:
            slots_df = with_expressions(slots_df, pending_exprs)
            pending_exprs = {}
        bucket_expr = cross_bucket(
            list(map(quote_identifier, input_columns)), spec.cross_buckets
        )
        pending_exprs[slot_column(cross_name(cross))] = bucket_expr
    return with_expressions(slots_df, pending_exprs) if pending_exprs else slots_df


def with_slots(encoded_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add a slot column for every feature to the encoded rows."""
    encoded_df = split_codegen_stage(encoded_df, len(spec.features))
    bucketized_df = bucketize(encoded_df, spec.numerics, spec.boundary_count)
    return cross_features(
        assign_id_slots(bucketized_df, spec.categoricals, spec.id_space), spec
    )


def assemble_features(
    encoded_df: DataFrame, spec: FeatureSpec, output_column: str = "features"
) -> DataFrame:
    """Add an MLlib vector column of size ``spec.width``, with 1 at every active index."""
    return assemble_slots(
        with_slots(encoded_df, spec), spec, encoded_df.columns, output_column
    )


def assemble_slots(
    slots_df: DataFrame,
    spec: FeatureSpec,
    keep: Sequence[str],
    output_column: str = "features",
) -> DataFrame:
    """Return the ``keep`` columns and a sparse vector assembled from existing slot columns."""
    indices = array_of(
        f"{quote_identifier(s)} + {b.offset}"
        for s, b in zip(spec.slot_columns, spec.blocks)
    )
    sparse_expr = f"""transform(array(array_compact({indices})), active -> named_struct(
        'type', 0, 'size', {spec.width}, 'indices', active, 'values', array_repeat(1D, size(active))
    ))[0]"""
    # JSON is the only way to build a vector in SQL. VectorAssembler would add per-slot metadata.
    vector_json = F.expr(f"to_json(named_struct('vector', {sparse_expr}))")
    vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    metadata = {"ml_attr": {"num_attrs": spec.width}}
    return slots_df.select(*keep, vector.alias(output_column, metadata=metadata))


def explode_active_features(
    vectors_df: DataFrame,
    spec: FeatureSpec,
    keys: Sequence[str],
    column: str = "features",
) -> DataFrame:
    """Explode one-hot vectors into rows of ``keys``, active ``feature_index`` and ``feature``."""
    feature_cases = " ".join(
        f"WHEN feature_index < {block.offset + block.size} THEN {string_literal(block.feature)}"
        for block in spec.blocks
    )
    # MLlib stores very short vectors in dense format, without indices.
    index_expr = (
        "CAST(coalesce(_vector.indices[_entry], _entry) AS BIGINT) AS feature_index"
    )
    return (
        vectors_df.select(*keys, F.unwrap_udt(column).alias("_vector"))
        .selectExpr("*", "posexplode_outer(_vector.values) AS (_entry, _value)")
        .where("_value <> 0")
        .selectExpr(*map(quote_identifier, keys), index_expr)
        .selectExpr("*", f"CASE {feature_cases} END AS feature")
    )
