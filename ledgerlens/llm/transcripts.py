"""Recover who speaks in plain-text transcripts, and render the turns in one form.

Transcripts mark speakers in many ways, and leave marks out. A hidden Markov model reads them line
by line. Its states are a role and whether the line begins a turn; what it sees of a line is the
kind of speaker marker at its start, whether a blank line stands before it, and whether it asks a
question. The most likely path (Viterbi) gives every line its role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.texts import slices

ROLES = ("system", "user", "assistant")
# Names that transcripts give their speakers, by role.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "prompt", "student"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model", "tutor"),
}
ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
MARKER = re.compile(r"\s{0,3}[#*<\[|]{0,4}\s?([A-Za-z]{1,14})\s?\d{0,3}\s?[*\]|>]{0,4}(?::[*]{0,2}|(?<=[\]|>]))(?:\s|$)")
TURNS = "turns array<struct<role:string,text:string>>"

# Chances of what a line shows, for lines that begin a turn and lines that go on.
MARKED = {"own": 0.80, "other": 0.01, "name": 0.07, "none": 0.12}
MARKED_INSIDE = {"own": 0.002, "other": 0.002, "name": 0.016, "none": 0.98}
BLANK_BEFORE = (0.15, 0.6)
QUESTION = {"system": 0.02, "user": 0.45, "assistant": 0.12}
BEGINS = 0.3
FIRST = {"system": 0.3, "user": 0.6, "assistant": 0.1}
# The next speaker, given who spoke last.
NEXT = {"system": {"system": 0.02, "user": 0.9, "assistant": 0.08},
        "user": {"system": 0.03, "user": 0.05, "assistant": 0.92},
        "assistant": {"system": 0.03, "user": 0.92, "assistant": 0.05}}

_START = np.log([FIRST[r] for r in ROLES] + [1e-12] * 3)
_MOVES = np.log([[BEGINS * NEXT[a][b] for b in ROLES] + [(1 - BEGINS) if a == b else 1e-12 for b in ROLES]
                 for a in ROLES] * 2)


def _seen(line: str, blank: bool, marker: str | None) -> np.ndarray:
    """Log-chance of a line in each state: beginning a turn of each role, then going on with it."""
    out = []
    for begins, marked in ((1, MARKED), (0, MARKED_INSIDE)):
        for role in ROLES:
            named = ROLE_OF.get(marker) if marker else None
            kind = "none" if not marker else "name" if not named else "own" if named == role else "other"
            before = BLANK_BEFORE[begins]
            asks = QUESTION[role]
            out.append(np.log(marked[kind]) + np.log(before if blank else 1 - before)
                       + np.log(asks if line.rstrip().endswith("?") else 1 - asks))
    return np.array(out)


def parse(text: str | None) -> list[dict[str, str]]:
    """The turns of one transcript, without their markers. Turns left empty are dropped.

    A marker is the name of a role, or another name that begins several lines: "Warning:" once is text.
    """
    lines, seen, blank = [], [], False
    whole = (text or "").split("\n")
    names = Counter(found[1].lower() for found in map(MARKER.match, whole) if found)
    for line in whole:
        if not line.strip():
            blank = True
            if lines:
                lines[-1] = (lines[-1][0] + "\n", *lines[-1][1:])
            continue
        found = MARKER.match(line)
        if found and found[1].lower() not in ROLE_OF and names[found[1].lower()] < 2:
            found = None
        lines.append((line, found))
        seen.append(_seen(line, blank, found and found[1].lower()))
        blank = False
    if not lines:
        return []
    best, back = _START + seen[0], []
    for now in seen[1:]:
        paths = best[:, None] + _MOVES
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + now
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    turns: list[tuple[str, list[str]]] = []
    for state, (line, found) in zip(reversed(path), lines):
        if state < len(ROLES):
            turns.append((ROLES[state], []))
            line = line[found.end():] if found else line
        turns[-1][1].append(line)
    joined = [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]
    return [turn for turn in joined if turn["text"]]


def parse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Turns and canonical text of every transcript.

    ``transcripts`` has ``transcript_id`` and ``text``; other columns are ignored. Returns one row
    per row given: ``transcript_id``, ``turns`` (role and text, in order) and ``rendered``, where
    each turn is its role in ``<|...|>``, a line break and its text. A null, empty or blank text has
    no turns and renders as an empty text. Repeated rows come out alike.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for part in slices(batches):
            turns = pa.array([parse(text) for text in part.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([part.column("transcript_id"), turns], names=["transcript_id", "turns"])

    parsed = transcripts.select(F.col("transcript_id").cast("long").alias("transcript_id"), "text").mapInArrow(
        rows, f"transcript_id long, {TURNS}")
    shown = F.transform("turns", lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text))
    return parsed.withColumn("rendered", F.array_join(shown, "\n"))
