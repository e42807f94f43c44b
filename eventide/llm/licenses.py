"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds every notice phrase in a single pass over a
text's words. Where it meets an identifier tag, the expression behind the tag
is parsed by the shunting-yard method and evaluated: AND needs every part, OR
lets the reader choose the freest, WITH adds an exception to a licence.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import id_and_text, map_rows
from eventide.sources.tables import table_path

#: Phrases reported on their own, and the label of each.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notice phrases, and the label of each.
NOTICE_PHRASES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
TAG_TEXT = re.compile(rb"(?i)spdx-license-identifier:([^\r\n]*)")

#: How freely a text under a licence may be reused, by the start of its label; the longest start counts.
FREEDOM = {
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "gpl": 0.4,
    "isc": 1.0,
    "lgpl": 0.5,
    "mit": 1.0,
    "mpl": 0.6,
    "public-domain": 1.0,
    "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.3
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def freedom(label: str) -> float:
    """Freedom of one licence id, by the longest known start of it."""
    known = [k for k in FREEDOM if label == k or label.startswith(k + "-")]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def postfix(expression: str) -> list[str] | None:
    """Shunting-yard: the expression in postfix order, or None if it isn't well formed."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[\w.+:-]+", expression.lower()):
        if token == "(" or token not in PRECEDENCE and token != ")":
            if not operand_next:
                return None
            if token == "(":
                held.append(token)
            else:
                out.append(token)
                operand_next = False
            continue
        if operand_next:
            return None
        least = PRECEDENCE.get(token, 0)
        while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= least:
            out.append(held.pop())
        if token == ")":
            if not held:
                return None
            held.pop()
        else:
            held.append(token)
            operand_next = True
    if operand_next or "(" in held:
        return None
    return out + held[::-1]


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """The licences that bind under an expression, and how free they leave the reader."""
    steps = postfix(expression)
    if steps is None:
        return None
    held: list[tuple[frozenset[str], float]] = []
    for step in steps:
        if step not in PRECEDENCE:
            held.append((frozenset([step]), freedom(step)))
            continue
        right, left = held.pop(), held.pop()
        if step == "or":
            held.append(left if left[1] >= right[1] else right)
        elif step == "and":
            held.append((left[0] | right[0], min(left[1], right[1])))
        else:  # an exception loosens the licence on its left
            held.append((left[0], min(1.0, left[1] + 0.2)))
    return held[0]


def build_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of one text."""
    words = (text or b"").translate(TO_WORDS).split()
    joined = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    places: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    score, tagged = 1.0, False
    for end, phrase in automaton.iter(joined):
        if phrase in BASE_PHRASES:
            places.append(joined.count(" ", 0, end - len(phrase) - 1))
            base.add(BASE_PHRASES[phrase])
        if phrase == TAG:
            tagged = True
        else:
            labels.add(BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase])
    score = min([score, *map(freedom, labels)])
    for expression in TAG_TEXT.findall(text) if tagged else ():
        if value := evaluate(expression.decode("utf-8", "replace")):
            labels |= value[0]
            score = min(score, value[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


COLUMNS = {"doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
           "base_labels": "string", "labels": "string", "score": "double"}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every whole text, one row for each input row.

    ``n_base`` counts all places of the base phrases; ``first_word`` and
    ``last_word`` are the word positions where the first and the last begin
    (null without any). ``labels`` adds further notices and the licences of
    identifier tags; tags that can't be parsed add nothing. ``score`` is how
    freely the text may be reused: the least free notice decides, and a text
    without notices has 1. Null texts count as empty; repeated rows are
    answered one by one; other columns are ignored.
    """

    def start():
        automaton = build_automaton()
        return lambda ids, texts: [ids, *zip(*(scan_text(t, automaton) for t in texts), strict=True)]

    return map_rows(id_and_text(docs, id_col, text_col), COLUMNS, start)


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels, places and reuse score of every document."""
    return scan_licenses(spark.read.parquet(table_path(base, "documents")))
