"""Normalise chat records in different layouts to canonical turns, using only DataFrame operations.

A record's schema *fingerprint* is the hash of its sorted field paths, such as ``messages[].role``. Each distinct
fingerprint is matched to a layout once and joined back to the records. The layout defines how to extract the turns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm.frames import or_empty, isolate_columns, materialize_with_count
from txrisk.operators.slicing import look_up


@dataclass(frozen=True)
class FieldTurn:
    """A fixed-role turn built by concatenating the non-empty fields at ``paths``. Omitted if optional and empty."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n", *(nullif(_text_at(record, path), lit("")) for path in self.paths)
        )
        turns = array(_turn_struct(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """Extracts one turn per element of the array at ``path``, or one from the record itself if ``path`` is None."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        messages = (
            array(record) if self.path is None else _elements_at(record, self.path)
        )
        return transform(
            messages,
            lambda message: _turn_struct(
                self._role(message), _text_at(message, self.text)
            ),
        )

    def _role(self, message: Column) -> Column:
        role = _text_at(message, self.role)
        return coalesce(
            *(
                when(role == name, canonical)
                for name, canonical in self.role_names.items()
            ),
            role,
        )


@dataclass(frozen=True)
class Layout:
    """A chat schema that matches records with all ``required`` field paths. ``parts`` extract the turns in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldTurn | Messages, ...]


def _make_qa_layout(
    question_field: str, answer_field: str, *context_fields: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        FieldTurn("user", (question_field, *context_fields)),
        FieldTurn("assistant", (answer_field,)),
    )
    return Layout(
        f"{question_field}_{answer_field}", (question_field, answer_field), parts
    )


_SYSTEM_TURN = FieldTurn("system", ("system",), optional=True)

# Common layouts of instruction and chat datasets. Order matters: the first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, Messages("messages", "role", "content[].text")),
    ),
    Layout(
        "conversations",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    _make_qa_layout("instruction", "output", "input"),
    _make_qa_layout("instruction", "response", "context"),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("question", "answer"),
    Layout("turn", ("role", "text"), (Messages(None, "role", "text"),)),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (structs of ``role`` and ``text``) to rows with a JSON ``record``.

    Layout matching ignores field order, null fields and unknown fields. A missing role or text becomes an empty
    string. Rows are retained with null ``layout`` and ``turns`` if the record is null, is not a JSON object, matches
    no layout or exceeds Spark's JSON limits (20 million characters per string).
    """
    df, restore = isolate_columns(records, "record")
    max_depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.required
    )
    df = df.withColumn("parsed", with_pushdown_barrier(try_parse_json("record")))
    df = df.withColumn(
        "paths",
        with_pushdown_barrier(
            sort_array(_field_paths(col("parsed"), lit(""), max_depth))
        ),
    )
    df = df.withColumn("fingerprint", xxhash64("paths"))

    def has_required_paths(layout: Layout) -> Column:
        return (
            size(array_except(lit([f".{path}" for path in layout.required]), "paths"))
            == 0
        )

    matched_layout = coalesce(
        *(when(has_required_paths(layout), layout.name) for layout in layouts)
    )
    schemas = (
        df.select("fingerprint", "paths")
        .distinct()
        .groupBy("fingerprint")
        .agg(F.min(matched_layout).alias("layout"))
    )
    df = look_up(
        df,
        *materialize_with_count(schemas, "chat-schemas"),
        ["fingerprint"],
        monotonically_increasing_id(),
    )

    def extract_turns(layout: Layout) -> Column:
        return when(
            col("layout") == layout.name,
            concat(*(part.turns(col("parsed")) for part in layout.parts)),
        )

    return restore(
        df.withColumn("turns", coalesce(*map(extract_turns, layouts))),
        "fingerprint",
        "layout",
        "turns",
    )


def turn_records(conversations: DataFrame) -> DataFrame:
    """Convert per-turn rows to ``conv_id``, ``turn`` and a JSON ``record``. Null roles and texts become empty."""
    df, _ = isolate_columns(conversations, "conv_id", "turn", "role", "text")
    return df.select(
        "conv_id",
        "turn",
        to_json(_turn_struct(col("role"), col("text"))).alias("record"),
    )


def _field_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the distinct paths of a JSON value and its descendants, up to ``depth`` levels deep, skipping nulls."""
    paths = array(path)
    if depth:
        entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        children = coalesce(
            transform(
                entries,
                lambda entry: _child_struct(
                    concat(path, lit("."), entry.key), entry.value
                ),
            ),
            transform(
                _elements_at(value, ""),
                lambda element: _child_struct(concat(path, lit("[]")), element),
            ),
        )
        child_paths = transform(
            children, lambda child: _field_paths(child.value, child.path, depth - 1)
        )
        paths = array_union(paths, coalesce(flatten(child_paths), array()))
    return when(isnull(value) | is_variant_null(value), array()).otherwise(paths)


def _child_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def _elements_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at ``path``. ``[].`` concatenates the elements' texts, or reads a non-array field directly."""
    field_path, _, element_path = path.partition("[].")
    field_text = try_variant_get(value, f"$.{field_path}", "string")
    if not element_path:
        return field_text
    element_texts = transform(
        _elements_at(value, field_path), lambda element: _text_at(element, element_path)
    )
    return coalesce(array_join(element_texts, ""), field_text)
