"""Secret scans: credentials by pattern and by the entropy of their characters.

Known forms (assigned passwords and tokens, access key ids, long hexadecimal runs) are found by
pattern.  Other long strings are candidates: a window slides over each, the counts of its characters are
updated by the one that leaves and the one that enters, and the string is a secret if the Shannon entropy
of some window passes the limit for its character class.  Harmless parts, such as a date in front, are cut
off first and the rest is tested; only a string that is harmless as a whole is left alone.

Everything runs as DataFrame expressions on one scan, without a shuffle.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import once

#: Pattern of each known kind, and the least length of what must be that long.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = {"assign": (ASSIGNED, 12), "access": (r"AKIA[A-Z0-9]{14,}", 18), "hex": (r"[0-9a-f]{16,}", 16)}

#: What a text must hold for a match of each kind; far cheaper to look for than the match.
HINTS = {"assign": "[:=]", "access": "AKIA", "hex": "[0-9a-f]{16}", "entropy": "[A-Za-z0-9+/_=-]{20}"}

#: A string that is one match of a known kind from end to end.
WHOLLY_KNOWN = f"^(?:{KNOWN['access'][0]}|{KNOWN['hex'][0]})$"

#: Candidates for the entropy test.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Characters in a window, and the least entropy of one in bits by character class.
WINDOW = 20
CLASSES = (("^[0-9A-Fa-f]+$", 3.0), ("^[0-9A-Z]+$", 3.5), ("", 3.7))

#: Long runs of letters, and the least entropy of one by whether its case changes as in no identifier.
LETTERS = r"([A-Za-z]{20,})"
ODD_CASE = "[A-Z][a-z][A-Z]"
LETTER_LIMITS = (3.7, 4.0)

#: Harmless parts of high entropy: a date in front, with or without a time, and runs of the alphabet.
HARMLESS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?=[T_-])(?:[T_-][0-9]{2}-?[0-9]{2}(?:-?[0-9]{2})?Z?(?![0-9A-Za-z]))?"
    r"|(?i:0123456789abcdef(?:ghijklmnopqrstuvwxyz)?|abcdefghijkl(?:mnopqrstuvwxyz)?|example)"
)
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: What a path of words and short numbers does not have.
NO_PATH = rf"^[0-9]|[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{{5}}|\+|{ODD_CASE}"

MARK, OTHER = "\x01", "\x02"

#: Parts of a text that are gone through together; an even number, so that each block starts outside of a match.
BLOCK = 512


def split_at(text: Column, pattern: str | Column) -> Column:
    """``text`` cut around the matches of ``pattern``, which have the odd indexes from 0.

    A mark character that the text itself holds is taken for another control character.
    """
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    return F.split(marked, MARK, -1)


def _term(count: Column) -> Column:
    """What a character with this count adds to the sum of n log n in a window."""
    table = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    return F.element_at(table, count + 1)


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` characters in a row of ``string``."""

    def numbered(chars: Column) -> Column:
        return once(F.array_distinct(chars), lambda kinds: once(
            F.transform(chars, lambda c: F.array_position(kinds, c).cast("int")), lambda numbers: _slide(numbers, F.size(kinds))
        ))

    return once(F.split(string, ""), numbered)


def _slide(numbers: Column, kinds: Column) -> Column:
    """The highest entropy of a window that slides over ``numbers`` from 1 to ``kinds``."""
    start = F.struct(
        F.array_repeat(F.lit(0), kinds).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("at"), F.lit(1e9).alias("least")
    )

    def step(state: Column, entering: Column) -> Column:
        # One character enters; the one WINDOW places before it leaves.
        full = state["at"] >= WINDOW
        leaving = F.when(full, F.element_at(numbers, F.greatest(state["at"] - WINDOW + 1, F.lit(1)))).otherwise(0)
        old = F.when(full, F.element_at(state["counts"], F.greatest(leaving, F.lit(1)))).otherwise(0)
        new = F.element_at(state["counts"], entering) - (leaving == entering).cast("int")
        total = state["sum"] - _term(old) + _term(F.greatest(old - 1, F.lit(0))) - _term(new) + _term(new + 1)
        least = F.when(state["at"] + 1 >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == entering).cast("int") - (i + 1 == leaving).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"), (state["at"] + 1).alias("at"), least.alias("least"))

    return F.aggregate(numbers, start, step, lambda state: F.lit(log2(WINDOW)) - state["least"] / WINDOW)


def _is_random(string: Column) -> Column:
    return once(F.regexp_replace(string, HARMLESS, ""), lambda rest: _has_random_run(rest) | (~string.rlike(UUID) & _is_random_mix(rest)))


def _is_random_mix(string: Column) -> Column:
    """Whether letters mixed with digits, or with upper case in odd places, are random."""
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    mixed = string.rlike("[A-Za-z]") & (string.rlike("[0-9]") | string.rlike(ODD_CASE))
    return F.when(mixed & string.rlike(NO_PATH), highest_entropy(string) >= limit).otherwise(False)


def _has_random_run(string: Column) -> Column:
    """Whether some long run of letters alone is random."""
    odd, usual = LETTER_LIMITS
    runs = F.regexp_extract_all(string, F.lit(LETTERS), F.lit(1))
    random = F.exists(runs, lambda run: highest_entropy(run) >= F.when(run.rlike(ODD_CASE), odd).otherwise(usual))
    return F.when(string.rlike(LETTERS), random).otherwise(False)


def _is_known(kind: str, string: Column) -> Column:
    pattern, length = KNOWN[kind]
    value = F.regexp_extract(string, pattern, 2) if kind == "assign" else string
    return F.char_length(value) >= length


#: kind, pattern to look for, test of what it finds.
RULES = [(kind, pattern, lambda s, kind=kind: _is_known(kind, s)) for kind, (pattern, _) in KNOWN.items()]
RULES.append(("entropy", CANDIDATE, _is_random))


def _may_hold(text: Column, kind: str, pattern: str) -> Column:
    return text.rlike(HINTS[kind]) & text.rlike(pattern)


def _spans(text: Column, order: int, kind: str, pattern: str, test) -> Column:
    """``start, order, end, kind`` of each match that passes ``test``, in code points, end exclusive."""
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(state["match"] & test(part), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["match"]).alias("match"), found.alias("found"))

    def walk(blocks: Column) -> Column:
        """Spans block by block: a list that grows by one is copied each time, so it has to stay short."""
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda size, part: size + F.char_length(part)))
        return once(sizes, lambda sizes: F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block,
            F.struct(F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda a, b: a + b).alias("at"), F.lit(False).alias("match"), empty.alias("found")),
            step,
            lambda state: state["found"],
        ))))

    def in_blocks(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return once(F.transform(starts, lambda start: F.slice(parts, start, BLOCK)), walk)

    # Most texts have no match: only the others are cut up.
    return F.when(_may_hold(text, kind, pattern), once(split_at(text, pattern), in_blocks)).otherwise(empty)


def _masked(text: Column, kind: str, pattern: str, test) -> Column:
    mask = lambda part, i: F.when((i % 2 == 1) & test(part), f"[{kind}]").otherwise(part)
    return F.array_join(F.transform(split_at(text, pattern), mask), "")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``secrets`` for every row of ``docs``.

    ``secrets`` lists ``start, order, end, kind`` by start, then in the order assign, access, hex,
    entropy.  Spans of one kind never overlap; those of different kinds can, but a string that is a hexadecimal run or access
    key id as a whole is not listed again for its entropy.  Null and empty texts have none.  Rows are judged one by one, so repeated rows and null ids change nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    unknown = lambda string: F.when(string.rlike(WHOLLY_KNOWN), False).otherwise(_is_random(string))
    rules = [*RULES[:-1], ("entropy", CANDIDATE, unknown)]
    spans = [_spans(text, i, *rule) for i, rule in enumerate(rules)]
    return docs.select("doc_id", "text", F.array_sort(F.concat(*spans)).alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns, with ``[kind]`` in ``text`` in place of each secret.

    Null texts, and texts without a string that could be a secret, stay exactly as they are; in the
    others the control character U+0001 becomes U+0002.
    """
    for kind, pattern, test in RULES:
        text = F.when(_may_hold(F.col("text"), kind, pattern), _masked(F.col("text"), kind, pattern, test)).otherwise(F.col("text"))
        docs = docs.withColumn("text", text)
    return docs
