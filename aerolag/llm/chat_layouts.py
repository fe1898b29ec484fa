"""Normalize chat records to canonical turns by schema fingerprinting, using only built-in DataFrame functions.

The nested field paths of each JSON record are hashed, and the hash selects a ``Layout``: a declarative mapping from
record fields to turns. Supporting another dataset only requires a new layout definition.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.corpus import flatten_row_struct

_TURNS = "array<struct<role:string,text:string>>"


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _as_array(value: Column) -> Column:
    """Cast a variant to an array, wrapping any non-array value in a single-element array."""
    return F.coalesce(_get_variant_field(value, "", "array<variant>"), F.array(value))


def _extract_content(message: Column, path: str) -> Column:
    """Extract the text at ``path``, joining a list of content parts with blank lines."""

    def extract_part_text(part: Column) -> Column:
        is_object = _get_variant_field(part, "", "map<string,variant>").isNotNull()
        return F.when(is_object, _get_variant_field(part, "text")).otherwise(
            _get_variant_field(part, "")
        )

    texts = F.transform(
        _get_variant_field(message, path, "array<variant>"), extract_part_text
    )
    return F.coalesce(F.array_join(texts, "\n\n"), _get_variant_field(message, path))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """Builds one turn with a fixed role by joining the non-empty ``fields`` with blank lines.

    Only the first field is required. An ``optional`` turn has no required fields and is omitted if its text is empty.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each input field path to whether it is required."""
        return {
            path: index == 0 and not self.optional
            for index, path in enumerate(self.fields)
        }

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_variant_field(record, path), F.lit(""))
                for path in self.fields
            ),
        )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Builds one turn per object at ``path``, or from the record itself if ``path`` is empty.

    ``roles`` maps source role names to canonical ones. A message's text may be a list of parts, each a string or an
    object with a ``text`` field. Parts without text, such as images, are skipped.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each input field path to whether it is required."""
        return {
            f"{self.path}.{name}".lstrip("."): True for name in (self.role, self.text)
        }

    def turns(self, record: Column) -> Column:
        return F.transform(
            _as_array(_get_variant_field(record, self.path, "variant")), self._turn
        )

    def _turn(self, message: Column) -> Column:
        raw_role = _get_variant_field(message, self.role)
        mapped_roles = (
            F.when(raw_role == source, canonical)
            for source, canonical in self.roles.items()
        )
        return _turn(
            F.coalesce(*mapped_roles, raw_role), _extract_content(message, self.text)
        )


@dataclass(frozen=True)
class Layout:
    """A named sequence of turn builders. ``ignored`` lists fields of other layouts that are allowed but not read."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]
    ignored: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        input_paths = {
            path: is_required
            for part in self.parts
            for path, is_required in part.paths().items()
        }
        return dict.fromkeys(self.ignored, False) | input_paths

    def shapes(self) -> Iterator[list[str]]:
        """Yield every combination of field paths that matches this layout."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [
            path for path, is_required in self.paths().items() if not is_required
        ]
        for count in range(len(optional) + 1):
            for optional_subset in combinations(optional, count):
                yield [*required, *optional_subset]

    def turns(self, record: Column) -> Column:
        return F.concat(*(part.turns(record) for part in self.parts))


_SYSTEM = FixedRoleTurn("system", ["system"], optional=True)

LAYOUTS = (
    Layout("single_turn", [MessageTurns("", "role", "text")]),
    Layout(
        "messages",
        [_SYSTEM, MessageTurns("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM,
            MessageTurns(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "completion",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["completion"]),
        ],
    ),
    Layout(
        "response",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["response"]),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["question", "context"]),
            FixedRoleTurn("assistant", ["answer"]),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
        ignored=["text"],
    ),
)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON record, keeping null fields so that its layout can still be detected."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def with_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role, text) for the JSON text in ``record``.

    Fields that appear in no layout are excluded from the fingerprint, so extra metadata is allowed. If two layouts
    have the same fingerprint, the first is used. A null role or text becomes an empty string. Null, malformed and
    unrecognized records are kept with null ``layout`` and ``turns``. Existing columns with these names are replaced.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed = records.select(
        F.struct("*").alias("row"), F.try_parse_json("record").alias("parsed")
    )
    paths = F.array_intersect(
        _field_paths(F.col("parsed"), F.lit(""), depth), F.lit(known_paths)
    )

    layout_name = F.when(F.col("parsed").isNull(), F.lit(None).cast("string"))
    turns = F.when(F.col("layout").isNull(), F.lit(None).cast(_TURNS))
    for layout in layouts:
        fingerprints = [_fingerprint(F.lit(shape)) for shape in layout.shapes()]
        layout_name = layout_name.when(
            F.col("fingerprint").isin(fingerprints), layout.name
        )
        turns = turns.when(
            F.col("layout") == layout.name, layout.turns(F.col("parsed"))
        )
    classified = parsed.withColumn("fingerprint", _fingerprint(paths)).withColumn(
        "layout", layout_name
    )
    return flatten_row_struct(
        classified.withColumn("turns", turns), "fingerprint", "layout", "turns"
    )


def find_unknown_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, depth: int = 3
) -> DataFrame:
    """Return the ``count`` of unmatched records per set of field ``paths``, to help identify missing layouts."""
    unmatched = with_canonical_turns(records.select("record"), layouts).filter(
        F.col("layout").isNull()
    )
    paths = F.sort_array(
        F.array_distinct(_field_paths(F.try_parse_json("record"), F.lit(""), depth))
    )
    return unmatched.select(paths.alias("paths")).groupBy("paths").count()


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's dotted field paths up to ``depth`` levels deep. Array elements share the array's path."""

    def expand_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)
        child_prefix = F.concat(path, F.lit("."))
        child_paths = F.transform(
            _as_array(entry["value"]),
            lambda child: _field_paths(child, child_prefix, depth - 1),
        )
        return F.concat(F.array(path), F.flatten(child_paths))

    entries = F.map_entries(_get_variant_field(value, "", "map<string,variant>"))
    return F.coalesce(
        F.flatten(F.transform(entries, expand_entry_paths)),
        F.array().cast("array<string>"),
    )
