"""Exploratory data profiling. All columns share the same few scans, and only counts are shuffled."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from evenlend.functions.values import (
    double_array_literal,
    nan_to_null,
    present,
    quote_identifier,
)
from evenlend.operators.fairness import unpivot_attributes
from evenlend.operators.ordering import get_top_k
from evenlend.operators.quantiles import QUARTILES, unpivot_to_series, summarize_series
from evenlend.runtime import collect_bounded, create_small_df


def split_columns_by_type(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names, in schema order. Booleans count as numeric."""
    fields = [field for field in df.schema if field.name not in exclude]
    numeric_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return numeric_cols, [
        field.name for field in fields if field.name not in numeric_cols
    ]


def _unpivot_numeric(
    df: DataFrame, columns: Collection[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric columns to ``(*id_cols, column_no, value)`` rows, with null for missing values."""
    return df.select(
        *id_cols, posexplode(array(*map(present, columns))).alias("column_no", "value")
    )


def _lookup_column_name(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("column_no")].alias("column_name")


def _null_flags(columns: Sequence[str]) -> Column:
    return array(*(expr(f"{quote_identifier(name)} IS NULL") for name in columns))


def _null_counts(columns: Sequence[str]) -> Column:
    return array(
        *(expr(f"count_if({quote_identifier(name)} IS NULL)") for name in columns)
    )


def count_duplicates(df: DataFrame, output: str = "n_duplicates") -> DataFrame:
    """Return one row with the total row count minus the distinct row count, treating nulls as equal.

    Rows are compared by a 128-bit fingerprint, so 16 bytes are shuffled instead of the full row. The probability of
    any hash collision among a trillion rows is about 1e-15.
    """
    # Spark's hash functions skip nulls, so the null mask is hashed as well.
    hash_inputs = [_null_flags(df.columns), *df.columns]
    counts_df = df.groupBy(
        xxhash64(lit(1), *hash_inputs), xxhash64(lit(2), *reversed(hash_inputs))
    ).count()
    return counts_df.agg(coalesce(F.sum(col("count") - 1), lit(0)).alias(output))


def cross_join_aggregates(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df.agg(*(F.max(name).alias(name) for name in df.columns))


def summarize_dataset(df: DataFrame, key: str, label: Column) -> DataFrame:
    """Return one row with the table's shape, missing value counts, class sizes and duplicate count ignoring ``key``."""
    df = nan_to_null(df)
    totals_df = df.agg(
        count("*").alias("n_rows"),
        _null_counts(df.columns).alias("missing"),
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
    )
    n_labelled = col("n_positive") + col("n_negative")
    return cross_join_aggregates(totals_df, count_duplicates(df.drop(key))).select(
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "n_duplicates",
        aggregate("missing", lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_missing_cells"
        ),
        size(F.filter("missing", lambda n: n > 0)).alias("n_missing_columns"),
        "n_positive",
        "n_negative",
        (col("n_rows") - n_labelled).alias("n_unlabelled"),
        try_divide("n_positive", n_labelled).alias("positive_rate"),
    )


def compute_class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Compute the count and proportion of each class among labelled rows."""
    grouped = (
        df.select(label)
        .unpivot([], [label], "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
    )
    counts_df = grouped.agg(count("*").alias("n"))
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("column_name"))
    )


def profile_missing_values(df: DataFrame, top_k: int = 20) -> DataFrame:
    """Return the columns with the most null or NaN values, omitting columns that have none."""
    totals_df = nan_to_null(df).agg(
        count("*").alias("n_rows"), _null_counts(df.columns).alias("missing")
    )
    missing_df = (
        totals_df.select(
            "n_rows", posexplode("missing").alias("column_no", "n_missing")
        )
        .where(col("n_missing") > 0)
        .select(
            _lookup_column_name(df.columns),
            "n_missing",
            (col("n_missing") / col("n_rows")).alias("missing_fraction"),
        )
    )
    ranked_df = get_top_k(missing_df, [-col("n_missing"), col("column_name")], top_k)
    return ranked_df.select("column_name", "rank_no", "n_missing", "missing_fraction")


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int = 30) -> DataFrame:
    """Compute equal-width histograms over each column's range, including empty bins. Constant columns get one bin."""
    values_df = _unpivot_numeric(df, columns).dropna()
    min_max_df = values_df.groupBy("column_no").agg(F.min("value"), F.max("value"))
    ranges = {
        i: (low, high - low)
        for i, low, high in collect_bounded(min_max_df, len(columns), "columns")
    }
    low, width = (
        double_array_literal(
            ranges.get(i, (0.0, 0.0))[field] for i in range(len(columns))
        )[col("column_no")]
        for field in (0, 1)
    )

    bin_index = coalesce(
        floor(try_divide(n_bins * (col("value") - low), width)), lit(0)
    )
    binned_df = values_df.select(
        "column_no", least(bin_index, lit(n_bins - 1)).cast("int"), lit(1)
    )
    all_bins_df = create_small_df(
        df.sparkSession,
        [
            (i, bin_no, 0)
            for i, (_, extent) in ranges.items()
            for bin_no in range(n_bins if extent else 1)
        ],
        "column_no int, bin_no int, n int",
    )
    return (
        all_bins_df.union(binned_df)
        .groupBy("column_no", "bin_no")
        .agg(F.sum("n").alias("n"))
        .select(
            _lookup_column_name(columns),
            "bin_no",
            (low + col("bin_no") * width / n_bins).alias("lower_edge"),
            (low + (col("bin_no") + 1) * width / n_bins).alias("upper_edge"),
            "n",
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    summaries = summarize_series(
        unpivot_to_series(df, columns), list(QUARTILES.values())
    )

    def build_row(column_no: int, name: str) -> tuple:
        if column_no not in summaries:
            return name, 0, *[None] * 7
        summary = summaries[column_no]
        stddev = (summary.squares / (summary.n - 1)) ** 0.5 if summary.n > 1 else None
        return (
            name,
            summary.n,
            summary.mean,
            stddev,
            summary.lowest,
            *summary.quantiles,
            summary.highest,
        )

    schema = (
        "column_name string, n bigint, mean_value double, std_value double, min_value double,"
        " q25 double, q50 double, q75 double, max_value double"
    )
    return create_small_df(
        df.sparkSession, starmap(build_row, enumerate(columns)), schema
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 2_000
) -> DataFrame:
    """Compute summary statistics per group and column in a single scan.

    Count, mean, min and max are exact. Quartiles have a relative rank error of at most ``1 / accuracy``, and distinct
    counts come from a HyperLogLog sketch with a standard error below 1%.
    """
    hll_sketch = hll_sketch_agg(when(isnotnull("value"), xxhash64("value")), 14)
    return (
        _unpivot_numeric(df, columns, *by)
        .groupBy(*by, "column_no")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            hll_sketch_estimate(hll_sketch).alias("n_distinct"),
        )
        .select(
            *by,
            _lookup_column_name(columns),
            "n",
            "mean_value",
            "min_value",
            "max_value",
            *(
                col("quartiles")[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ),
            "n_distinct",
        )
    )


def profile_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category's count and proportion, with its column's non-null count, cardinality and mode."""
    values_df = df.select(
        posexplode(array(*(col(c).cast("string") for c in columns))).alias(
            "column_no", "category"
        )
    )
    counts_df = values_df.groupBy("column_no", "category").agg(
        count("*").alias("n_cells"), count("category").alias("n")
    )
    column_stats_df = counts_df.groupBy("column_no").agg(
        F.sum("n_cells").alias("n_rows"),
        F.sum("n").alias("n_filled"),
        count("category").alias("n_categories"),
        F.min(struct(-col("n"), "category"))["category"].alias("top"),
    )
    # Safe to broadcast: the statistics have one row per column.
    return (
        counts_df.where(col("n") == col("n_cells"))
        .join(broadcast(column_stats_df), "column_no")
        .select(
            _lookup_column_name(columns),
            "category",
            "n",
            (col("n") / col("n_rows")).alias("row_share"),
            "n_filled",
            "n_categories",
            (col("category") == col("top")).alias("is_top"),
        )
    )


def compute_group_rates(
    df: DataFrame, label: str, attributes: Sequence[str]
) -> DataFrame:
    """Rank each attribute's groups by mean label, adding the max-min rate gap and a flag for the smallest group."""
    rates_df = (
        unpivot_attributes(df.where(col(label).isNotNull()), attributes, label)
        .groupBy("attribute", "group_value")
        .agg(count("*").alias("n"), avg(label).alias("default_rate"))
    )
    window = Window.partitionBy("attribute")
    return rates_df.withColumns(
        {
            "rank_no": row_number().over(
                window.orderBy(desc("default_rate"), "group_value")
            ),
            "rate_gap": F.max("default_rate").over(window)
            - F.min("default_rate").over(window),
            "is_smallest": row_number().over(window.orderBy("n", "group_value")) == 1,
        }
    )


def count_domain_violations(
    df: DataFrame, valid_ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count valid, missing and out-of-range values per column. Range bounds are inclusive."""
    low, high = (
        double_array_literal(bounds)[col("column_no")]
        for bounds in zip(*valid_ranges.values())
    )
    is_valid = col("value").between(low, high)
    invalid_value = when(~is_valid, col("value"))
    counts_df = (
        _unpivot_numeric(df, valid_ranges)
        .groupBy("column_no")
        .agg(
            count_if(is_valid).alias("n_valid"),
            count_if(isnull("value")).alias("n_missing"),
            count(invalid_value).alias("n_outside"),
            F.min(invalid_value).alias("lowest_outside"),
            F.max(invalid_value).alias("highest_outside"),
        )
    )
    columns_df = create_small_df(
        df.sparkSession, enumerate(valid_ranges), "column_no int, column_name string"
    )
    joined_df = columns_df.join(counts_df, "column_no", "left").drop("column_no")
    return joined_df.fillna(0, ["n_valid", "n_missing", "n_outside"])
