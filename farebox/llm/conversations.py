"""Repair of the turns of conversations: roles that alternate, no empty, repeated or broken-off turns.

A conversation is sound if its roles are an optional system turn and then pairs
of a user and an assistant turn. The cheapest edits that make it so are a
shortest path through a lattice of turns and roles.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"

# What the roles so far amount to, and the role that an edit may add next.
NOTHING, SYSTEM, OPEN, WHOLE = "0SUA"
NEXT = {NOTHING: "u", SYSTEM: "u", OPEN: "a", WHOLE: "u"}
AFTER = {"u": OPEN, "a": WHOLE}
ROLES = {"u": "user", "a": "assistant"}

# A turn is one letter: its role's initial (x: any other), in upper case if its
# text breaks off, or "-" if it must go.
TURNS = "suaxSUAX-"
PIECE = 256  # turns searched at once


def _moves(turn: str) -> list[tuple[str, str, str, int]]:
    """The edits of one turn: state before, state after, edit and cost."""
    out = [(state, state, DELETE, DELETE_COST) for state in NEXT]
    extra = TRUNCATED_COST if turn.isupper() else 0
    for state, role in NEXT.items() if turn != "-" else ():
        kept = turn.lower() == role
        out.append((state, AFTER[role], KEEP if kept else REROLE, extra + (0 if kept else RELABEL_COST)))
    return [*out, (NOTHING, SYSTEM, KEEP, extra)] if turn in "sS" else out


MOVES = {turn: _moves(turn) for turn in TURNS}
INSERTS = [(state, AFTER[role], INSERT, INSERT_COST) for state, role in NEXT.items()]


@lru_cache(100_000)
def _route(turns: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from one state to another over some turns, by bidirectional Dijkstra.

    Of equally cheap ways the one whose edits come first in ASCII order. Both
    searches go on until no way of the least cost can be left unmet.
    """
    reached = [{(0, start): (0, "")}, {(len(turns), end): (0, "")}]  # from the start, and back from the end
    heaps, settled, best = [[(0, 0, start)], [(0, -len(turns), end)]], [set(), set()], None
    while any(heaps):
        least = [heap[0][0] if heap else 0 for heap in heaps]
        if best and sum(least) > best[0]:
            break
        back = not heaps[0] or bool(heaps[1]) and least[1] < least[0]
        # Among equal costs turns come in the order of the search, as only they can be free.
        _, at, state = heappop(heaps[back])
        node = abs(at), state
        if node in settled[back]:
            continue
        settled[back].add(node)
        cost, edits = reached[back][node]
        if node in settled[not back]:
            other = reached[not back][node]
            best = min(filter(None, (best, (cost + other[0], other[1] + edits if back else edits + other[1]))))
        place = node[0] - back
        steps = [(node[0], move) for move in INSERTS]
        if 0 <= place < len(turns):
            steps += [(node[0] + (-1 if back else 1), move) for move in MOVES[turns[place]]]
        for then, (before, after, edit, price) in steps:
            if state != (after if back else before):
                continue
            to = then, before if back else after
            label = cost + price, edit + edits if back else edits + edit
            if to in settled[back]:
                continue
            if to in settled[not back]:
                other = reached[not back][to]
                best = min(filter(None, (best, (label[0] + other[0], other[1] + label[1] if back else label[1] + other[1]))))
            known = reached[back].get(to)
            if known is None or label < known:
                reached[back][to] = label
                heappush(heaps[back], (label[0], -then if back else then, to[1]))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits that make a conversation sound; ``turns`` holds one letter of ``TURNS`` each.

    Long conversations are searched in pieces, for every state between two.
    """
    ways = {NOTHING: (0, "")}
    for at in range(0, len(turns), PIECE):
        routes = {
            (start, end): _route(turns[at : at + PIECE], start, end)
            for start in ways
            for end in (NEXT if at + PIECE < len(turns) else (NOTHING, WHOLE))
        }
        onward: dict[str, tuple[int, str]] = {}
        for (start, end), route in routes.items():
            if route:
                way = ways[start][0] + route[0], ways[start][1] + route[1]
                onward[end] = min(way, onward.get(end, way))
        ways = onward
    return min(ways.values())


def planned_edits(turns: str | None) -> dict:
    """Cost, audit and edits of a conversation; an edit names its turn (from 1) and the role it gives, if any."""
    cost, audit = cheapest_edits(turns or "")
    state, at, edits = NOTHING, 0, []
    for edit in audit:
        at += edit != INSERT
        role = None
        if edit == KEEP and state == NOTHING and turns[at - 1] in "sS":
            state = SYSTEM
        elif edit != DELETE:
            given = NEXT[state]
            state, role = AFTER[given], None if edit == KEEP else ROLES[given]
        edits.append({"edit": edit, "place": None if edit == INSERT else at, "role": role})
    return {"cost": cost, "audit": audit, "edits": edits}


def _read(turns: DataFrame) -> DataFrame:
    """Turns with a key in place of equal texts; a null role or text counts as one blank."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``conv_id, turn, role, text``: its faults and the edits that mend it.

    - ``gaps``: turn numbers missing between the first and the last; ``blank``,
      ``duplicate``, ``truncated``: turns without a character, with role and
      text of an earlier turn, and not ending in ``.``, ``!`` or ``?`` (each
      turn counts once, in this order); ``illegal``: neighbouring turns whose
      roles do not follow on one another.
    - ``cost`` and ``audit``: the cheapest edits, one letter each. K keeps a
      turn, R gives it the role user or assistant (1), D deletes it (2; blank
      and duplicate turns must go), I inserts an empty turn (5). A truncated
      turn that stays costs 5 more.
    - ``edits``: for each letter the role it gives, and the ``turn``, ``own``
      role and text ``key`` of the turn concerned.

    Turns come by number, null first, and those of one number by role and text
    key. Only roles and 16-byte keys are gathered by conversation, never texts.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "key")
    copies = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    after = F.lag(initial).over(in_order)
    narrow = (
        _read(turns)
        .select("conv_id", "turn", "role", "key", fault.alias("fault"))
        .withColumn("again", F.row_number().over(copies) > 1)
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("illegal", after.isNotNull() & ~F.concat(after, initial).isin("su", "ua", "au"))
        .withColumn("new_number", F.col("turn").isNotNull() & ~F.lag("turn").over(in_order).eqNullSafe(F.col("turn")))
        .withColumn("fault", F.when(F.col("again") & F.coalesce(F.col("fault") != "blank", F.lit(True)), "duplicate").otherwise(F.col("fault")))
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    gathered = narrow.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "turn", F.col("role").alias("own"), "key"))).alias("rows"),
    )
    plan = F.udf(planned_edits, "struct<cost:bigint,audit:string,edits:array<struct<edit:string,place:int,role:string>>>", useArrow=True)
    row = lambda edit: F.get("rows", edit.place - 1)
    detailed = F.transform(
        "plan.edits", lambda e: F.struct(e.edit.alias("edit"), e.role.alias("role"), row(e).turn.alias("turn"), row(e).own.alias("own"), row(e).key.alias("key"))
    )
    return gathered.withColumn("plan", plan(F.array_join(F.transform("rows", lambda r: r.letter), ""))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit", detailed.alias("edits")
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`plan_repairs`: ``conv_id, place, edit, turn, role, text``.

    ``place`` orders a conversation's turns. Inserted turns have an empty text
    and no ``turn``.
    """
    edits = plans.select("conv_id", F.posexplode("edits").alias("place", "e")).where(F.col("e.edit") != DELETE)
    edits = edits.select("conv_id", "place", "e.edit", "e.turn", F.col("e.own").alias("own"), "e.key", F.coalesce("e.role", "e.own").alias("role"))
    # Of equal turns all but the first are deleted, so a text's key names one turn.
    texts = _read(turns).groupBy("conv_id", F.col("role").alias("own"), "key").agg(F.first("text").alias("text"))
    joined = edits.join(texts, ["conv_id", "own", "key"], "left")
    return joined.select("conv_id", "place", "edit", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults, cost and audit of each conversation, and ``repaired_sha256`` of its mended ``role:text`` lines."""
    plans = stored(plan_repairs(turns), "repairs")
    line: Column = F.concat_ws(":", "role", "text")
    lines = repaired_turns(turns, plans).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    digest = F.sha2(F.coalesce(F.array_join(F.transform("lines", lambda x: x.line), "\n"), F.lit("")), 256)
    return plans.drop("edits").join(lines, "conv_id", "left").withColumn("repaired_sha256", digest).drop("lines")
