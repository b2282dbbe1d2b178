"""Repair of conversations whose turns are lost, empty, doubled, cut off or out of order.

A good conversation is empty, or an optional system turn and then pairs of user and assistant. The
cheapest way there depends on each turn's role and fault alone, so a conversation is written as a
signature of one letter a turn. Signatures are sorted from their ends. Those with a common ending
then follow one another, and share the nodes of that ending in an automaton that grows from the end:
each node is worked out once, for every state of the grammar, whatever the number of conversations
that run through it. Only the nodes of the present signature are held.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.arrow import map_rows
from tripscope.session import materialize

#: What a text must hold not to be blank, and what it ends with if it is whole.
FILLED, WHOLE = "[^\\x20\\x09-\\x0D]", "[.!?][\\x20\\x09-\\x0D]*\\z"
#: Edits by their letters: delete a turn, insert an empty one, keep it, or give it another role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Letters of a signature: a turn to delete, and any role but the three known ones. Known roles have
#: their initials. A capital is a turn that is cut off, which costs 1 if it stays.
BROKEN, OTHER = "x", "o"

#: Where a conversation stands, by what came last: nothing, a system turn, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next as a pair demands it, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}


class Step(NamedTuple):
    """The cheapest way on from one node in one state: its whole cost, the first edit, and the state after it."""

    cost: int
    edit: str
    after: int


Node = tuple[Step, ...]


def _with_inserts(steps: list[Step | None]) -> Node:
    """Allow empty turns to be put in first. A way never needs more of them than there are states."""
    for _ in steps:
        for state, (_, after) in NEXT.items():
            if steps[after] is not None:
                put = Step(steps[after].cost + COSTS[INSERT], INSERT, after)
                steps[state] = min(put, steps[state] or put)
    return tuple(steps)


#: The node after the last turn: a conversation may end before its first turn or after an assistant.
END = _with_inserts([Step(0, "", START), None, None, Step(0, "", ASSISTANT)])


def node_before(letter: str, following: Node) -> Node:
    """The node of a turn, given the one of all that follows it.

    Of equally cheap edits the one with the smallest letter comes first. As a letter leads to one
    state only, this gives the smallest of all cheapest audits."""
    steps: list[Step | None] = []
    for state, (role, after) in NEXT.items():
        ways = [Step(following[state].cost + COSTS[DELETE], DELETE, state)]
        if letter != BROKEN:
            cut = letter.isupper()
            ways.append(Step(following[after].cost + COSTS[REROLE] + cut, REROLE, after))
            if letter.lower() == role[0]:
                ways.append(Step(following[after].cost + COSTS[KEEP] + cut, KEEP, after))
            elif letter.lower() == "s" and state == START:
                ways.append(Step(following[SYSTEM].cost + COSTS[KEEP] + cut, KEEP, SYSTEM))
        steps.append(min(ways))
    return _with_inserts(steps)


def cheapest_repairs(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and edits of each signature. They should come sorted from their ends."""
    nodes, held = [END], ""  # nodes[n] stands before the last n letters of ``held``, which is reversed
    for signature in signatures:
        ending = signature[::-1]
        shared = next((n for n, (a, b) in enumerate(zip(ending, held, strict=False)) if a != b), min(len(ending), len(held)))
        del nodes[shared + 1:]
        for letter in ending[shared:]:
            nodes.append(node_before(letter, nodes[-1]))
        held = ending
        edits, state, left = [], START, len(ending)
        while (step := nodes[left][state]).edit:
            edits.append(step.edit)
            state, left = step.after, left - (step.edit != INSERT)
        yield signature, nodes[-1][START].cost, "".join(edits)


def _turns(turns: DataFrame) -> DataFrame:
    columns = (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))
    return turns.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns]).fillna("", ["role", "text"])


def _together(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, in order. Partitions are sorted on disk if need be."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _signatures(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``signature``, ``gaps``, the number of turns with each fault, and ``illegal``."""
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(~F.col("text").rlike(FILLED), "blank").when(again, "duplicate") \
        .when(~F.col("text").rlike(WHOLE), "truncated").otherwise("")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), BROKEN) \
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    # The window finds its rows together already.
    rows = _together(turns.repartition("conv_id").withColumn("fault", fault)) \
        .select("conv_id", "turn", initial, "fault", letter)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        every = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for conversation, own in itertools.groupby(every, key=lambda row: row[0]):
            letters, faults, illegal, before = [], Counter(), 0, None
            least = latest = None
            distinct = 0
            for _, turn, role, kind, one in own:
                letters.append(one)
                faults[kind] += 1
                illegal += before is not None and before + role not in ("su", "ua", "au")
                before = role
                if turn != latest:  # sorted: those without a number come first, equal ones together
                    least, latest, distinct = turn if least is None else least, turn, distinct + 1
            gaps = latest - least + 1 - distinct if distinct else 0
            yield conversation, "".join(letters), gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal

    return map_rows(rows, join, "conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long")


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: what is wrong with it and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter. Turns are
    taken by number, those without one first, equal ones by role and text. A NULL role or text counts
    as empty; rows without a ``conv_id`` are one conversation.

    ``gaps`` counts turn numbers that are missing between the first and the last. The first fault of
    each turn counts: ``blank`` (no text), ``duplicate`` (role and text occur earlier) or ``truncated``
    (doesn't end with a full stop, exclamation or question mark). ``illegal`` counts neighbours whose
    roles can't follow one another. ``audit`` has a letter for each edit of the cheapest repair, in
    order: K keeps a turn, R gives it the role that is due, D deletes it, I inserts an empty one. ``cost``
    is the sum of 2 for each R and I, 3 for each D and 1 for each truncated turn that stays. Of equally
    cheap repairs the first in alphabetical order is taken."""
    found = materialize(_signatures(_turns(turns)), "signatures")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return cheapest_repairs(signature for batch in batches for signature in batch["signature"].to_pylist())

    ending = F.reverse("signature")
    sorted_ones = found.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    return found.join(map_rows(sorted_ones, repair, "signature string, cost long, audit string"), "signature").drop("signature")


def repaired_conversations(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``faults`` is the table of :func:`conversation_faults` for the same turns. The turns of a
    conversation follow one another in one partition. Where all turns are deleted, none are left."""
    audits = faults.select("conv_id", "audit", F.lit(0).alias("kind"))
    both = _turns(turns).withColumn("kind", F.lit(1)).unionByName(audits, allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            for conversation, role, text, edits in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit")], strict=True):
                if edits is not None:  # the row that comes before the conversation's turns
                    audit, at, state, place = edits, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        due, after = NEXT[state]
                        if edit == KEEP:
                            due, after = role, SYSTEM if state == START and role[0] == "s" else after
                        yield conversation, place, due, text
                        state, place = after, place + 1
                while audit[at:at + 1] == INSERT:
                    due, state = NEXT[state]
                    yield conversation, place, due, ""
                    at, place = at + 1, place + 1

    return map_rows(_together(both, "kind"), apply, "conv_id long, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of all its turns as ``role:text``, a line each.

    ``repaired`` comes from :func:`repaired_conversations`, in its order. Texts are hashed as they pass."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        every = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for conversation, own in itertools.groupby(every, key=lambda row: row[0]):
            found = hashlib.sha256()
            for _, place, role, text in own:
                found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, found.hexdigest()

    return map_rows(repaired, digest, "conv_id long, repaired_sha256 string")
