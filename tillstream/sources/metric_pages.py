"""The collectors' text exposition format for metrics: ``name{label="value"} 12 1700000000000``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import with_pushdown_barrier
from tillstream.functions.labels import escape_label_value, unescape

# Labels that identify the scrape target.
TARGET_LABELS = ("job", "instance")

_LABEL_PATTERN = r'([A-Za-z_]\w*+)="((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]Inf"
_SAMPLE_PATTERN = rf"(?s)\A[\w:]++(?:\{{(?:{_LABEL_PATTERN}(?:,|(?=\}})))*+\}})? (?:{_NUMBER_PATTERN})(?: -?\d++)?\z"
_NEXT_LABEL_PATTERN = rf"(?s)[{{,]{_LABEL_PATTERN}"

# Inclusive timestamp bounds in epoch milliseconds, covering years 1 to 9999.
_EARLIEST = -62_135_596_800_000
_LATEST = 253_402_300_799_999


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse scraped pages into samples, adding an ``up`` sample per scrape (0 if it failed).

    Comments and malformed lines are skipped. Every sample gets its page's job and instance labels.
    """
    up_line = F.when(F.col("body").isNull(), "up 0").otherwise("up 1")
    text = F.replace(F.concat_ws("\n", up_line, "body"), F.lit("\r\n"), F.lit("\n"))
    lines = pages.select(
        "scrape_id",
        "scraped_at",
        *TARGET_LABELS,
        F.explode(F.split(text, "\n")).alias("line"),
    ).where(F.col("line").rlike(_SAMPLE_PATTERN))

    trailing_tokens = F.split(F.substring_index("line", "}", -1), " ")
    parsed_columns = {
        "metric": F.substring_index(F.substring_index("line", " ", 1), "{", 1),
        "names": F.regexp_extract_all("line", F.lit(_NEXT_LABEL_PATTERN), 1),
        "values": F.regexp_extract_all("line", F.lit(_NEXT_LABEL_PATTERN), 2),
        "value": F.get(trailing_tokens, 1).try_cast("double"),
        "time": F.get(trailing_tokens, 2),
    }
    millis = F.col("time").try_cast("bigint")
    is_ts_missing = F.col("time").isNull()
    samples = (
        lines.select("*", with_pushdown_barrier(parsed_columns))
        .where(F.size(F.array_distinct("names")) == F.size("names"))
        .where(is_ts_missing | millis.between(_EARLIEST, _LATEST))
    )

    labels = F.map_from_arrays("names", F.transform("values", unescape))
    sample_labels = F.map_filter(labels, lambda name, _: ~name.isin(*TARGET_LABELS))
    target_labels = F.map_from_arrays(
        F.lit(list(TARGET_LABELS)), F.array(*TARGET_LABELS)
    )
    return samples.select(
        "scrape_id",
        "metric",
        F.map_concat(sample_labels, target_labels).alias("labels"),
        F.when(is_ts_missing, F.col("scraped_at"))
        .otherwise(F.timestamp_millis(millis))
        .alias("ts"),
        "value",
    )


def format_sample_line() -> Column:
    """Format ``metric``, ``label_set``, ``value`` and ``ts`` as an exposition format line."""
    labels = F.transform(
        "label_set",
        lambda label: F.concat(
            label.key, F.lit('="'), escape_label_value(label.value), F.lit('"')
        ),
    )
    label_block = F.concat(F.lit("{"), F.array_join(labels, ","), F.lit("}"))
    series = F.concat_ws("", "metric", F.when(F.size("label_set") > 0, label_block))
    return F.concat_ws(
        " ", series, F.col("value").cast("string"), F.unix_millis("ts").cast("string")
    )
