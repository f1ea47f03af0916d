"""Normalise chat records with different layouts into one training format with a loss mask.

A record's layout is detected from its schema fingerprint, a hash of its nested field paths. The
fingerprint selects a declarative mapping to canonical (role, text) turns, which a chat template
renders as one text per conversation, or per section of a very long conversation. Only built-in
Spark SQL functions are used.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_TURNS_TYPE = "array<struct<role: string, text: string>>"
# Spans are extracted in chunks because Spark scans a string from the start for each substring.
_SPANS_PER_CHUNK = 128


@dataclass(frozen=True)
class FieldTurnSpec:
    """Maps fields to a single turn with a fixed role, joining their text with blank lines.

    The turn is omitted if the record has none of the fields.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column, present_paths: Column) -> Column:
        field_texts = [
            F.nullif(_get_variant_string(record, path), F.lit(""))
            for path in self.paths
        ]
        turn = _turn(F.lit(self.role), F.concat_ws("\n\n", *field_texts))
        has_any_field = F.arrays_overlap(present_paths, F.lit(list(self.paths)))
        return F.when(has_any_field, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class MessageTurnSpec:
    """Maps each element of the array at ``within`` (or the record itself, if unset) to a turn.

    Attributes:
        roles: Mapping from layout-specific role names to canonical ones.
    """

    role_path: str
    text_path: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role_path, prefix + self.text_path

    def turns(self, record: Column, present_paths: Column) -> Column:
        if self.within is None:
            return F.array(self._turn(record))
        messages = F.try_variant_get(record, f"$.{self.within}", "array<variant>")
        return F.transform(messages, self._turn)

    def _turn(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role_path)
        role_cases = [
            F.when(role == alias, canonical) for alias, canonical in self.roles.items()
        ]
        return _turn(
            F.coalesce(*role_cases, role), _get_variant_string(message, self.text_path)
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema, defined by its ordered turn specs and optional field paths."""

    name: str
    parts: tuple[FieldTurnSpec | MessageTurnSpec, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for spec in self.parts for path in spec.paths}

    def turns(self, record: Column, present_paths: Column) -> Column:
        return F.concat(*(spec.turns(record, present_paths) for spec in self.parts))

    @property
    def fingerprints(self) -> list[str]:
        """One fingerprint for each combination of missing optional paths."""
        sizes = range(len(self.optional) + 1)
        missing_subsets = (
            missing for size in sizes for missing in combinations(self.optional, size)
        )
        signatures = (
            "\n".join(sorted(self.paths - set(missing))) for missing in missing_subsets
        )
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


_SYSTEM_TURN = FieldTurnSpec("system", ("system",))

# Layouts commonly used by open instruction and chat datasets.
LAYOUTS = (
    Layout("turn", (MessageTurnSpec("role", "text"),)),
    Layout(
        "messages",
        (_SYSTEM_TURN, MessageTurnSpec("role", "content", "messages")),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageTurnSpec(
                "from", "value", "conversations", {"human": "user", "gpt": ASSISTANT}
            ),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction", "input")),
            FieldTurnSpec(ASSISTANT, ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec(ASSISTANT, ("completion",)),
        ),
        ("system", "completion"),
    ),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout and extract its turns.

    Returns ``conv_id``, ``part``, ``paths``, ``fingerprint``, ``layout`` and ``turns`` per row.

    Each input row holds a JSON ``record`` with some or all turns of a conversation; ``part`` orders
    the records within a conversation. Paths that no layout reads, such as metadata, are excluded
    from the fingerprint. A null field counts as present and yields an empty role or text. Null,
    malformed and unrecognised records get a null layout and null turns, so they can be counted and
    inspected. Duplicate rows are preserved; other columns are ignored.
    """
    fingerprints = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints
    ]
    if len(fingerprints) != len(set(fingerprints)):
        raise ValueError(
            "two layouts have the same fields, so no fingerprint tells them apart"
        )
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = max(path.count(".") for path in known_paths) + 1
    record, paths = F.col("record"), F.col("paths")
    signature = F.array_join(F.array_intersect(F.lit(known_paths), paths), "\n")
    name_cases = [
        F.when(F.col("fingerprint").isin(layout.fingerprints), layout.name)
        for layout in layouts
    ]
    turn_cases = [
        F.when(F.col("layout") == layout.name, layout.turns(record, paths))
        for layout in layouts
    ]
    return (
        records.select("conv_id", "part", F.try_parse_json("record").alias("record"))
        .withColumn("paths", F.sort_array(_field_paths(record, F.lit(""), depth)))
        .withColumn("fingerprint", F.sha2(signature, 256))
        .withColumn("layout", F.coalesce(*name_cases))
        .withColumn("turns", F.coalesce(*turn_cases).cast(_TURNS_TYPE))
        .drop("record")
    )


def render_conversations(parsed_df: DataFrame, section_parts: int = 1024) -> DataFrame:
    """Render the ``text`` and ``loss_spans`` for each ``conv_id`` and ``section``.

    A section covers ``section_parts`` consecutive values of ``part``, so a typical conversation is
    one row and a very long one is spread across tasks. Concatenating the sections in order gives
    the full text.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of one assistant
    message. Any ``<|`` in a message is escaped with a backslash between the two characters, so
    messages cannot inject turn delimiters.

    Records are ordered by ``part`` (nulls last, in a null section), with ties broken by their
    turns. Duplicate records are all rendered. Records with an unrecognised layout are dropped, and
    those with a null ``conv_id`` form one conversation.
    """
    section_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(F.asc_nulls_last("part"), "turns")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("turn.role"), F.lit("\n"))
    turn_length = F.length("head") + F.length("body") + len(TURN_END)
    body_start = (
        F.sum(turn_length).over(section_window.orderBy("record", "position"))
        - turn_length
        + F.length("head")
    )
    span = F.struct("start", F.length("body").alias("length"))
    rendered_turn = F.struct(
        "start", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    return (
        parsed_df.selectExpr(
            "conv_id", "part", "turns", f"part div {section_parts} AS section"
        )
        .withColumn("record", F.row_number().over(section_window))
        # Use the outer explode so Spark does not re-parse each record to check that it has turns.
        .select("*", F.posexplode_outer("turns").alias("position", "turn"))
        .filter("position IS NOT NULL")
        .withColumns(
            {
                "head": header,
                "body": _escape_special_tokens("turn.text"),
                "role": F.col("turn.role"),
            }
        )
        .withColumn("start", body_start)
        .groupBy("conv_id", "section")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rendered_turn))["text"], "").alias(
                "text"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == ASSISTANT, span))
            ).alias("loss_spans"),
        )
    )


def compute_audit_digests(rendered_df: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute their sizes and SHA-256 digests for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Partial digests cannot be
    merged, so multi-section conversations, and only those, have their text collected into one row.
    """
    turn_lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    sectioned_ids_df = rendered_df.filter("NOT section <=> 0").selectExpr(
        "conv_id AS id", "true AS sectioned"
    )
    is_single_section = F.isnull("sectioned")

    def aggregate_digest(text: Column) -> Column:
        digest_or_text = (
            F.when(is_single_section, F.sha2(text, 256)).otherwise(text).alias("piece")
        )
        sections = F.sort_array(
            F.collect_list(F.struct(F.isnull("section"), "section", digest_or_text))
        )
        concatenated = F.array_join(sections["piece"], "")
        return F.when(is_single_section, concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return (
        rendered_df.join(
            materialize(sectioned_ids_df.distinct()), F.expr("conv_id <=> id"), "left"
        )
        .withColumn("turns", parse_turns("text"))
        .withColumn(
            "learned", F.array_join(extract_loss_span_text("text", "loss_spans"), "")
        )
        .groupBy("conv_id", "sectioned")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            aggregate_digest(F.array_join(turn_lines, "")).alias("turns_sha256"),
            F.sum(F.length("learned")).alias("loss_chars"),
            aggregate_digest(F.col("learned")).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .drop("sectioned")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse rendered text back into its original turns."""
    rendered_turns = F.filter(
        F.split(text, rf"\Q{TURN_END}\E"), lambda rendered_turn: rendered_turn != ""
    )

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return _turn(
            role,
            _unescape_special_tokens(F.substr(rendered_turn, F.length(header) + 2)),
        )

    return F.transform(rendered_turns, parse_turn)


def extract_loss_span_text(text: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each loss span."""

    def extract_chunk(chunk: Column) -> Column:
        offset = chunk[0]["start"]
        last_span = F.element_at(chunk, -1)
        chunk_text = F.substr(
            text, offset + 1, last_span["start"] + last_span["length"] - offset
        )
        return F.transform(
            F.array(chunk_text),
            lambda substring: F.transform(
                chunk,
                lambda span: _unescape_special_tokens(
                    F.substr(substring, span["start"] - offset + 1, span["length"])
                ),
            ),
        )[0]

    chunk_starts = F.sequence(F.lit(1), F.size(spans) + 1, F.lit(_SPANS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(spans, start, _SPANS_PER_CHUNK)
    )
    return F.flatten(
        F.transform(F.filter(chunks, lambda chunk: F.size(chunk) > 0), extract_chunk)
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """List an object's distinct field paths up to ``depth`` levels; ``[]`` marks array elements."""

    def get_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)
        elements = F.coalesce(
            F.try_variant_get(entry["value"], "$", "array<variant>"), F.array()
        )
        element_prefix = F.concat(path, F.lit("[]."))
        return F.concat(
            F.array(path),
            _field_paths(entry["value"], F.concat(path, F.lit(".")), depth - 1),
            F.flatten(
                F.transform(
                    elements,
                    lambda element: _field_paths(element, element_prefix, depth - 1),
                )
            ),
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(fields, get_entry_paths))), F.array()
    )


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _escape_special_tokens(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")
