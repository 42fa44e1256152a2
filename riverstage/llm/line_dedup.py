"""Boilerplate removal: drop lines that recur on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riverstage.llm.frames import join_narrow, text_digest, unnest_row, nest_row
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize_as_parquet

MAX_PAGE_RATIO = 0.05
TRIM_CHARS = " \t\r"


def remove_boilerplate(
    pages: DataFrame,
    site: Column,
    max_ratio: float = MAX_PAGE_RATIO,
    classes: DataFrame | None = None,
    count_as: str | None = "removed_lines",
) -> DataFrame:
    """Drop from ``text`` the lines found on more than ``max_ratio`` of their site's pages.

    ``site`` is a host, such as ``url_host(col("url"))``, or any other grouping key; rows where it
    is null form one site. A line found on only one page is always kept, however small the site.
    Lines are split on line feeds and compared by a 64-bit hash after trimming spaces, tabs and
    carriage returns. Blank lines are kept as formatting.

    Exact duplicate texts count as one page, in both the line frequency and the site total, so a
    repeated article does not become boilerplate. If ``classes`` from ``cluster_near_duplicates`` is
    given, near duplicates also count as one page.

    Every row is returned, with its number of removed lines in the ``count_as`` column, if set.
    Empty input produces empty output. The remaining lines keep their bytes and order, even in very
    long texts. A null text stays null, and a page containing only boilerplate becomes empty.
    """
    site = xxhash64(site, site.isNull())
    boilerplate_df = _find_boilerplate_by_site(
        _hash_page_lines(pages, site, classes), max_ratio
    )
    nested_df = nest_row(pages, site=site)
    lines = split("row.text", "\n")
    nested_df = nested_df.withColumn("input", spark_partition_id())
    joined_df = join_lookup(
        nested_df, boilerplate_df, ["site"], spread_by=["input"], how="left"
    )
    joined_df = joined_df.withColumn("lines", lines)

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return when(~_is_boilerplate(line_hash), line)

    masked_lines = zip_with(
        "lines", transform("lines", _line_hash), null_if_boilerplate
    )
    output_cols = {"text": array_join("kept", "\n")}
    if count_as:
        output_cols[count_as] = zeroifnull(array_size("lines") - array_size("kept"))
    return unnest_row(
        joined_df.withColumn("kept", array_compact(masked_lines)), **output_cols
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(TRIM_CHARS)))


def _is_boilerplate(line_hash: Column) -> Column:
    """Check whether ``line_hash`` is in the sorted ``boilerplate`` array using binary search.

    A linear scan would be quadratic in the line count for a long repeated page.
    """

    def advance(index: Column, stride: Column) -> Column:
        probe = index + stride
        return when(get("boilerplate", probe) <= line_hash, probe).otherwise(index)

    return get("boilerplate", aggregate("strides", lit(0), advance)).eqNullSafe(
        line_hash
    )


def _binary_search_strides(count: Column) -> Column:
    """Return the powers of two up to ``count`` in descending order."""
    exponents = sequence(length(F.bin(count)) - 1, lit(0))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _hash_page_lines(
    pages: DataFrame, site: Column, classes: DataFrame | None
) -> DataFrame:
    """Return each row's ``site``, hashed ``lines``, and a ``page`` id shared by its duplicates."""
    line_hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    hashed_pages = pages.select(site, text_digest(), line_hashes)
    hashed_pages = materialize_as_parquet(hashed_pages.toDF("site", "digest", "lines"))
    if classes is None:
        return hashed_pages.withColumn("page", xxhash64("digest"))
    duplicates_df = (
        classes.filter(col("class_size") > 1).select("digest", "class_id").distinct()
    )
    clustered_df = join_narrow(
        hashed_pages, materialize_as_parquet(duplicates_df), ["digest"], "left"
    )
    return clustered_df.withColumn("page", coalesce("class_id", xxhash64("digest")))


def _find_boilerplate_by_site(hashed_pages: DataFrame, max_ratio: float) -> DataFrame:
    """Return ``site``, its sorted ``boilerplate`` line hashes, and their binary search ``strides``.

    The array does not grow with the site's page count: each entry appears on over ``max_ratio`` of
    the pages, so its length is below the average lines per page divided by that ratio.
    """
    site_totals = materialize_as_parquet(
        hashed_pages.groupBy("site").agg(count_distinct("page").alias("total"))
    )
    recurring_lines = materialize_as_parquet(
        hashed_pages.select("site", "page", explode("lines").alias("line"))
        .filter(col("line") != _line_hash(lit("")))
        .groupBy("site", "line")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") > 1)
    )
    return materialize_as_parquet(
        join_lookup(recurring_lines, site_totals, ["site"], spread_by=["line"])
        .filter(col("pages") / col("total") > max_ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
        .withColumn("strides", _binary_search_strides(size("boilerplate")))
    )
