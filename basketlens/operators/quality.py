"""Data quality reports on the records that cleaning drops or merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import quoted
from basketlens.functions.money import line_total
from basketlens.functions.products import non_product_keyword
from basketlens.functions.text import is_missing_marker_sql, reporting_text
from basketlens.operators.cleaning import has_missing_marker, screen_rows
from basketlens.operators.outliers import (
    drop_outliers,
    exact_quartiles,
    is_within_fences,
)
from basketlens.operators.reporting import prepare_candidate_lines
from basketlens.sources.scratch import materialize

FUNNEL_STAGES = (
    "raw",
    "distinct",
    "complete",
    "dated",
    "valid",
    "unmarked",
    "within_fences",
    "products",
)
_STEP_BY_STAGE = {stage: step for step, stage in enumerate(FUNNEL_STAGES, start=1)}


def get_rejected_rows(
    screened_df: DataFrame, copies_per_chunk: int = 10_000
) -> DataFrame:
    """Return every raw row that cleaning removes, unchanged, with its rejection ``reason``.

    All but one copy of a duplicate row are a ``repeat``; the last is rejected only if it fails
    validation. Duplicates are repartitioned in chunks before they are exploded, so a row with
    millions of copies is not processed by a single task.
    """
    rejections = F.expr(
        "inline(array(struct('repeat' AS _reason, copies - 1 AS _rows),"
        " struct(reason AS _reason, if(reason IS NULL, 0L, 1L) AS _rows)))"
    )
    raw_columns = [
        quoted(name) for name in screened_df.drop("copies", "sold_at", "reason").columns
    ]
    chunks_df = (
        screened_df.where("copies > 1 OR reason IS NOT NULL")
        .select(*raw_columns, rejections)
        .where("_rows > 0")
        .withColumn(
            "_start", F.expr(f"explode(sequence(0L, _rows - 1, {copies_per_chunk}L))")
        )
        .repartition(*raw_columns, "_start")
    )
    reasons_sql = f"explode(array_repeat(_reason, int(least(_rows - _start, {copies_per_chunk}))))"
    return chunks_df.selectExpr(*raw_columns, f"{reasons_sql} AS reason")


def build_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Report the rows, customers and revenue remaining after each cleaning stage.

    Each distinct row is labelled with the last step it passes, so all stages share one pass
    over the input. A customer is counted at a stage if at least one of their rows passes it.
    """
    reason = F.col("reason")
    last_step_before_fences = (
        F.when(reason == "incomplete", _STEP_BY_STAGE["distinct"])
        .when(reason == "bad_date", _STEP_BY_STAGE["complete"])
        .when(reason == "not_a_sale", _STEP_BY_STAGE["dated"])
        .when(has_missing_marker(raw_df), _STEP_BY_STAGE["valid"])
        .otherwise(_STEP_BY_STAGE["unmarked"])
    )
    labelled_df = materialize(
        screen_rows(raw_df).select(
            "customer_id",
            "copies",
            last_step_before_fences.alias("last_step"),
            F.when(reason.isNull(), line_total()).alias("total_price"),
            non_product_keyword(reporting_text("description"))
            .isNull()
            .alias("is_product"),
        )
    )
    is_candidate = F.col("last_step") == _STEP_BY_STAGE["unmarked"]
    is_within = is_candidate & is_within_fences(
        exact_quartiles(labelled_df.where(is_candidate))
    )
    last_step = (
        F.when(is_within & F.col("is_product"), _STEP_BY_STAGE["products"])
        .when(is_within, _STEP_BY_STAGE["within_fences"])
        .otherwise(F.col("last_step"))
    )
    customer_max_step = F.max("last_step").over(Window.partitionBy("customer_id"))
    customer_steps_df = (
        labelled_df.groupBy("customer_id", last_step.alias("last_step"))
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("lines"),
            F.sum("total_price").alias("revenue"),
        )
        .withColumn(
            "most_durable",
            F.isnotnull("customer_id") & (F.col("last_step") == customer_max_step),
        )
    )
    stages_sql = ", ".join(_funnel_row_sql(stage) for stage in FUNNEL_STAGES)
    return customer_steps_df.selectExpr(f"array({stages_sql}) AS stages").select(
        F.inline("stages")
    )


def _funnel_row_sql(stage: str) -> str:
    def sum_sql(column: str, step: int) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE last_step >= {step}), 0)"

    def row_count_sql(step: int) -> str:
        return (
            sum_sql("lines", step)
            if step > _STEP_BY_STAGE["raw"]
            else sum_sql("copies", _STEP_BY_STAGE["raw"])
        )

    step = _STEP_BY_STAGE[stage]
    return f"""struct(
        {step} AS step,
        '{stage}' AS stage,
        {row_count_sql(step)} AS rows_left,
        {row_count_sql(step - 1)} - {row_count_sql(step)} AS rows_dropped,
        count_if(most_durable AND last_step >= {step}) AS customers,
        if({step} >= {_STEP_BY_STAGE["valid"]}, {sum_sql("revenue", step)}, NULL) AS revenue)"""


def profile_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count the ``nulls`` (including NaN), ``empties`` and missing-value ``markers`` per column.

    ``sole_cause`` counts the rows in which only this column is missing.
    """
    kind_cols = [f"kind_{index}" for index in range(len(raw_df.columns))]
    missing_count_sql = " + ".join(
        f"int({kind_col} IS NOT NULL)" for kind_col in kind_cols
    )
    # There are few distinct missing-value patterns, so the many aggregates below run on few rows.
    patterns_df = (
        raw_df.selectExpr(
            *[_missing_value_kind_sql(name, dtype) for name, dtype in raw_df.dtypes]
        )
        .toDF(*kind_cols)
        .groupBy(kind_cols)
        .agg(F.count("*").alias("lines"))
    )
    profiles = []
    for name, kind_col in zip(raw_df.columns, kind_cols):
        conditions = {
            metric: f"{kind_col} = '{metric}'"
            for metric in ("nulls", "empties", "markers")
        }
        conditions["sole_cause"] = f"{kind_col} IS NOT NULL AND {missing_count_sql} = 1"
        counts = [
            F.expr(f"coalesce(sum(lines) FILTER (WHERE {condition}), 0) AS {metric}")
            for metric, condition in conditions.items()
        ]
        profiles.append(F.struct(F.lit(name).alias("column_name"), *counts))
    return patterns_df.agg(F.array(profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def _missing_value_kind_sql(name: str, dtype: str) -> str:
    """Build SQL that classifies a missing value, or evaluates to null if the value is present."""
    value = quoted(name)
    cases = [f"WHEN {value} IS NULL THEN 'nulls'"]
    if dtype in ("float", "double"):
        cases.append(f"WHEN isnan({value}) THEN 'nulls'")
    if dtype == "string":
        cases += [
            f"WHEN {value} = '' THEN 'empties'",
            f"WHEN {is_missing_marker_sql(value)} THEN 'markers'",
        ]
    return f"CASE {' '.join(cases)} END"


def audit_non_products(valid_df: DataFrame) -> DataFrame:
    """Report lines, customers and revenue per description excluded by a non-product keyword."""
    is_non_product = F.col("keyword").isNotNull()
    candidates_df = prepare_candidate_lines(valid_df).select(
        "total_price",
        "keyword",
        *[
            F.when(is_non_product, F.col(name)).alias(name)
            for name in ("description", "customer_id")
        ],
    )
    return (
        drop_outliers(materialize(candidates_df))
        .where(is_non_product)
        .groupBy("description", "keyword")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_price").alias("revenue"),
        )
    )


def find_stock_code_collisions(valid_df: DataFrame) -> DataFrame:
    """Find cleaned stock codes shared by multiple raw codes, whose prices are therefore pooled.

    Raw codes and descriptions are deduplicated across the cluster before the per-code aggregation.
    """
    unpivot_sql = "stack(2, true, stock_code, false, description) AS (is_code, text)"
    variants_df = (
        valid_df.where(~has_missing_marker(valid_df))
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("lines"))
        .withColumns(
            {
                "code": reporting_text("stock_code"),
                "description": reporting_text("description"),
            }
        )
        .selectExpr("code AS stock_code", "lines", unpivot_sql)
        .groupBy("stock_code", "is_code", "text")
        .agg(F.sum("lines").alias("lines"))
    )
    return (
        variants_df.groupBy("stock_code")
        .agg(
            F.expr(
                "sort_array(collect_list(text) FILTER (WHERE is_code)) AS raw_codes"
            ),
            F.expr("sum(lines) FILTER (WHERE is_code) AS lines"),
            F.expr("count_if(NOT is_code) AS descriptions"),
        )
        .where("size(raw_codes) > 1")
    )
