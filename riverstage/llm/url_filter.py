"""URL allowlists and blocklists, applied with a sort-merge range join.

Hosts are keyed in reverse domain order, so ``www.example.net`` has the key ``net.example.www.``. A
host and all its subdomains then form one key interval, and any two such intervals are either nested
or disjoint. URLs and rules are range-partitioned and sorted together, and a single sweep with a
stack of open intervals finds the rules for each URL. The rule table is never broadcast or
collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from riverstage.llm.frames import get_shuffle_partitions, unnest_row, nest_row

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
SAMPLES_PER_RANGE = 50


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lower-cased. The result is empty if the URL is null or has no ``://``.
    """
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if null or without ``://``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on ``url``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule (host plus path) takes precedence, and ties go
    to the more specific host. A rule listed with both verdicts resolves to ``block``. If no rule
    matches, as for a null or malformed URL, ``rule`` is null and ``verdict`` is ``default``.

    Each input row produces exactly one output row, including duplicates. A rule without a path
    matches its whole host; a rule without a host or verdict is ignored. A task holds only the rules
    for its current URL's host and parent domains, and the URLs of a hot host are spread over many
    partitions. Long URLs are not truncated, and empty input produces empty output.
    """
    url = make_valid_utf8("url")
    # Salt the sort key so that the URLs of one host can be split across range partitions.
    salt = F.hex(xxhash64(url, spark_partition_id()))
    urls = nest_row(pages, host=url_host(url), path=url_path(url), chance=salt)
    sort_key = concat(_reversed_host_key(col("host")), lit("/"), "chance")
    urls = urls.withColumn("position", sort_key).drop("chance")

    num_ranges = get_shuffle_partitions(pages)
    boundaries = _compute_range_boundaries(urls, num_ranges)
    first_range, last_range = (
        _range_id(col(name), boundaries) for name in ("position", "end")
    )
    overlapping_ranges = explode(sequence(first_range, last_range))
    intervals = (
        _build_rule_intervals(rules).withColumn("range", overlapping_ranges).drop("end")
    )

    schema = StructType(
        [urls.schema[name] for name in ("row", "host", "path")]
    ).toNullable()
    result_df = (
        urls.withColumn("range", first_range)
        .unionByName(intervals, allowMissingColumns=True)
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("position")
        .mapInArrow(
            _sweep_sorted_range, schema.add("rule", "string").add("verdict", "string")
        )
    )
    return unnest_row(
        result_df, "host", "path", "rule", verdict=coalesce("verdict", lit(default))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_host_key(host: Column, last: str = ".") -> Column:
    return concat(array_join(reverse(F.split(host, r"\.")), "."), lit(last))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule with its key interval, from ``position`` to ``end``.

    The upper bound ends in "/" because that character sorts immediately after ".".
    """
    host = _lower_ascii(col("host"))
    return rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        host.alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
        _reversed_host_key(host).alias("position"),
        _reversed_host_key(host, last="/").alias("end"),
    )


def _compute_range_boundaries(urls: DataFrame, num_ranges: int) -> np.ndarray:
    """Sample boundaries for evenly sized range partitions. They affect skew, never the result."""
    sample_size = SAMPLES_PER_RANGE * num_ranges
    sample = urls.select("position").sample(
        sample_size / max(urls.count(), sample_size), seed=0
    )
    positions = sorted(row.position for row in sample.collect())
    splits = range(1, num_ranges) if positions else []
    return np.array(
        [positions[len(positions) * split // num_ranges] for split in splits], object
    )


def _range_id(position: Column, boundaries: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_range(positions: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            boundaries, positions.to_numpy(zero_copy_only=False)
        )
        return pa.array(range_ids, pa.int32())

    return find_range(position)


@dataclass
class _ActiveHostRules:
    """The rules of a host whose key interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))


def _sweep_sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in one sorted partition. Rows with a non-null verdict are rules."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = [
            batch[name].to_pylist() for name in ("position", "host", "path", "verdict")
        ]
        for position, host, path, verdict in zip(*columns, strict=True):
            while stack and not position.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                rule, verdict = _find_longest_matching_rule(stack, path)
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1].key != position:
                stack.append(_ActiveHostRules(position, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


def _find_longest_matching_rule(
    stack: list[_ActiveHostRules], path: str
) -> tuple[str | None, str | None]:
    matches = [
        (entry.host + path[:length], entry.verdicts[path[:length]])
        for entry in reversed(stack)
        for length in entry.path_lengths
        if path[:length] in entry.verdicts
    ]
    return max(matches, key=lambda rule: len(rule[0]), default=(None, None))
