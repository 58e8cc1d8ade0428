"""Render conversations as training text with a loss mask, using only DataFrame operations."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from txrisk.functions.columns import ColumnOrName, as_column, integer_divide
from txrisk.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from txrisk.llm.frames import isolate_columns, store
from txrisk.operators.ordered import with_running_aggregates


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker.
    This prevents content from opening or closing a turn, even for a tokenizer that is unaware of the escaping.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing)
        overlap = any(
            left[0] in right[1:] for left, right in product(markers, markers) if left
        )
        nested = self.opening in self.closing or self.closing in self.opening
        if (
            overlap
            or nested
            or not all(re.fullmatch(r"[^\\\n]{2,}", marker) for marker in markers)
        ):
            raise ValueError(
                "Markers have two or more characters, no backslash or line feed, and cannot overlap."
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text,
            rf"(?s)(?=\\|{re.escape(self.opening)}|{re.escape(self.closing)}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"\\(\\?)", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text. Newlines in the role are also backslash-escaped."""
        return concat(
            lit(self.opening),
            replace(self.escape(role), lit("\n"), lit("\\\n")),
            lit("\n"),
        )

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            pattern = rf"(?s)\A{re.escape(self.opening)}((?:[^\\\n]++|\\.)*+)\n(.*)"
            role, text = (
                self.unescape(regexp_extract(segment, pattern, group))
                for group in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        segments = split(formatted, re.escape(self.closing + "\n"))
        return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)

    def masked(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""
        raw = as_column(formatted).cast("binary")
        parts = transform(
            loss_spans,
            lambda span: substring(raw, span.start + 1, span.end - span.start),
        )
        return transform(parts, lambda part: self.unescape(part.cast("string")))


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Format rows with ``conv_id``, ``turn`` and a JSON ``record`` in any of the ``layouts`` as training text.

    A record holds a whole conversation or some of its turns. Records are ordered by ``turn`` (nulls last), with
    ties broken by a hash of the record. Duplicate rows are preserved. Rows with a null ``conv_id`` are grouped into
    a single conversation. Other columns are ignored.

    The result has ``conv_id``, ``part``, ``text``, ``n_turns``, ``n_unmapped`` (records that match no layout) and
    ``loss_spans``: the half-open UTF-8 byte range of the escaped text of each turn whose role is in ``loss_roles``.
    Each conversation produces one row (part 0) unless it exceeds ``part_bytes``. Longer conversations are split at
    turn boundaries into rows with increasing part numbers, so there is no limit on conversation size.
    """
    df = canonical_turns(
        isolate_columns(records, "conv_id", "turn", "record")[0], layouts
    )
    sort_keys = {
        "unnumbered": isnull("turn").cast("int"),
        "number": coalesce("turn", lit(0)),
        "tie": xxhash64("record"),
        "row_no": monotonically_increasing_id(),
    }
    turns = df.withColumns(sort_keys).select(
        "conv_id", *sort_keys, "layout", posexplode_outer("turns").alias("at", "said")
    )
    rendered = turns.select(
        "conv_id",
        *sort_keys,
        coalesce("at", lit(0)).alias("at"),
        isnull("layout").alias("unmapped"),
        col("said.role").isin(*loss_roles).alias("learned"),
        template.header(col("said.role")).alias("header"),
        template.escape(col("said.text")).alias("body"),
    )
    footer = template.closing + "\n"
    turn_bytes = (
        octet_length("header").cast("long")
        + octet_length("body")
        + len(footer.encode())
    )
    rendered = store(
        rendered.withColumn("size", coalesce(turn_bytes, lit(0))), "chat-turns"
    )

    with_offsets = with_running_aggregates(
        rendered, ["conv_id"], [*sort_keys, "at"], {"until": "size"}
    ).selectExpr("*", "until - size AS since")
    text = when(
        col("size") > 0,
        struct("since", concat("header", "body", lit(footer)).alias("text")),
    )
    span = array(
        col("since") + octet_length("header"), col("until") - len(footer.encode())
    )
    parts = with_offsets.groupBy(
        "conv_id", integer_divide(col("since"), part_bytes).alias("part")
    ).agg(
        array_join(sort_array(collect_list(text))["text"], "").alias("text"),
        count("body").alias("n_turns"),
        count_if("unmapped").alias("n_unmapped"),
        sort_array(collect_list(when(col("learned"), span))).alias("spans"),
        F.min("since").alias("origin"),
    )
    loss_spans = expr(
        "transform(spans, s -> struct(int(s[0] - origin) AS start, int(s[1] - origin) AS end))"
    )
    return parts.withColumn("loss_spans", loss_spans).drop("spans", "origin")


def audit_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation audit metrics by re-parsing the text and loss masks from :func:`format_chats`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    are the length and hash of all unescaped text covered by the mask. Parts are parsed before the shuffle, but
    SHA-256 cannot be combined from partial hashes, so each conversation must fit in a single column value.
    """
    turns = template.parse("text")
    parsed = formatted.select(
        "conv_id",
        "part",
        "n_unmapped",
        size(turns).alias("n_turns"),
        array_join(
            transform(turns, lambda t: concat_ws("\n", t.role, t.text, lit(""))), ""
        ).alias("said"),
        array_join(template.masked("text", "loss_spans"), "").alias("learned"),
        length("text").alias("chars"),
    )
    sorted_parts = sort_array(collect_list(struct("part", "said", "learned")))
    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(array_join(sorted_parts["said"], ""), 256).alias("turns_sha256"),
        F.sum(length("learned")).alias("loss_chars"),
        sha2(array_join(sorted_parts["learned"], ""), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_unmapped").alias("n_unmapped"),
    )
