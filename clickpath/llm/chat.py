"""Bringing conversations of many layouts into one chat format.

Records come as variants, from JSON or from typed columns.  The nested field paths
that a record has are hashed to a fingerprint, and the fingerprint selects the
declared mapping that turns the record into (role, text) turns.  Records that have the
fields of several layouts have fingerprints of their own.  Turns are then
written with a template that marks roles.  Control strings inside texts are
escaped, so a text can neither end its turn nor start another, and reading the
result back gives the texts unchanged.  All of it runs as built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_, or_
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"


class Layout(NamedTuple):
    """``paths``: the known fields a record of this layout has.  ``turns``: (role, path
    of the text) for each turn, where a role that starts with ``$`` is a path too.
    ``each``: instead, (list, role field, text field) for a list of messages."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None


#: In order of preference, for records that have the fields of several.
LAYOUTS = (
    Layout("messages", ("$.messages[0].role", "$.messages[0].content"), each=("$.messages", "role", "content")),
    Layout("conversations", ("$.conversations[0].from", "$.conversations[0].value"), each=("$.conversations", "from", "value")),
    Layout("instruction with input", ("$.instruction", "$.input", "$.output"),
           (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("instruction", ("$.instruction", "$.output"), (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("prompt and response", ("$.prompt", "$.response"), (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("prompt and completion", ("$.prompt", "$.completion"), (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("question and answer", ("$.question", "$.answer"), (("user", "$.question"), ("assistant", "$.answer"))),
    Layout("turn", ("$.role", "$.text"), (("$.role", "$.text"),)),
)
#: Other names for roles, in lists of messages.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character, < or [, of strings that chat templates use as marks.
_CONTROL = r"(?=\|(?:im_start|im_end|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"


def _has(record: Column, layout: Layout) -> Column:
    return reduce(and_, (F.variant_get(record, p, "variant").isNotNull() for p in layout.paths))


def schema_fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the field paths of all layouts that a record has in full.

    Other fields don't matter, and a field that holds null counts as present.
    """
    paths = sorted({p for layout in layouts for p in layout.paths})
    complete = {layout.name: _has(record, layout) for layout in layouts}
    return F.xxhash64(F.concat_ws(",", *(
        F.when(reduce(or_, (complete[layout.name] for layout in layouts if p in layout.paths)), F.lit(p)) for p in paths)))


def mappings(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[int, int]:
    """Number of the layout to read a record by, for every fingerprint that a record can have.

    The layout with exactly the record's fields comes first, else the first whose fields are among them.
    """
    table = {}
    for count in range(1, len(layouts) + 1):
        for some in combinations(layouts, count):
            paths = {p for layout in some for p in layout.paths}
            fits = [i for i, layout in enumerate(layouts) if paths.issuperset(layout.paths)]
            exact = [i for i in fits if len(layouts[i].paths) == len(paths)]
            unsigned = xxhash.xxh64_intdigest(",".join(sorted(paths)).encode(), seed=42)
            table[unsigned - (1 << 64) * (unsigned >> 63)] = (exact or fits)[0]
    return table


def _turns(record: Column, layout: Layout) -> Column:
    def text(path: str) -> Column:
        return F.coalesce(F.try_variant_get(record, path, "string"), F.lit(""))

    if layout.each:
        path, role, content = layout.each
        messages = F.try_variant_get(record, path, f"array<struct<`{role}`:string,`{content}`:string>>")

        def turn(m: Column) -> Column:
            named = F.coalesce(m[role], F.lit(""))
            for other, name in ROLES.items():
                named = F.when(m[role] == other, name).otherwise(named)
            return F.struct(named.alias("role"), F.coalesce(m[content], F.lit("")).alias("text"))

        return F.transform(messages, turn)
    return F.array(*(F.struct((text(r) if r.startswith("$") else F.lit(r)).alias("role"), text(t).alias("text"))
                     for r, t in layout.turns))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a record as an array of (role, text); NULL if no layout fits.

    The record's fingerprint picks the layout from the table of :func:`mappings`.
    """
    found = schema_fingerprint(record, layouts)
    known: dict[int, list[int]] = {}
    for fingerprint, number in mappings(layouts).items():
        known.setdefault(number, []).append(fingerprint)
    out = F.lit(None).cast(f"array<{TURN}>")
    for number, fingerprints in known.items():
        out = F.when(found.isin(fingerprints), _turns(record, layouts[number])).otherwise(out)
    return out


def unrecognised(records: DataFrame, record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The rows of ``records`` that fit no layout, which :func:`conversations` has no turns of."""
    return records.filter(canonical_turns(record, layouts).isNull())


def conversations(records: DataFrame, record: Column, id_col: str = "conv_id", order_col: str = "turn",
                  layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(id, ``turns``): all records of an id, in the order of ``order_col``, as one conversation.

    Rows that tie in ``order_col`` are ordered by role and text.  NULL texts and
    roles are empty.  A record that fits no layout adds no turns, and a
    conversation of only such records has none; :func:`unrecognised` returns them.  NULL ids form one conversation.
    A record may hold up to 128 MB, the most that Spark's variants take, and a conversation must fit into memory.
    """
    parts = records.select(F.col(id_col), F.col(order_col).alias("at"), canonical_turns(record, layouts).alias("turns"))
    together = F.array_sort(F.collect_list(F.struct("at", F.coalesce("turns", F.array().cast(f"array<{TURN}>")).alias("turns"))))
    return parts.groupBy(id_col).agg(together.alias("parts")).select(
        id_col, F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, after its first character."""
    return F.regexp_replace(text, rf"([<\[]\\*){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def render(turns: Column) -> Column:
    """Segments (text, loss) of the formatted conversation, in order.

    Their texts joined are the training string; ``loss`` marks what the model is
    trained to say, which is the texts of assistant turns.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """Read the turns back from a formatted conversation."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    whole = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark
    shape = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$"
    return F.transform(whole, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, shape, 1)).alias("role"), unescape(F.regexp_extract(p, shape, 2)).alias("text")))
