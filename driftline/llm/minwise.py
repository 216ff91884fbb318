"""Finds pairs of similar sets: minwise signatures, branching into small nodes, exact checks.

A signature holds, for each of many hash functions, a hash of the set's smallest element under
it. Two sets agree at one place with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.components import joined_labels, smallest_reachable, stored
from driftline.llm.words import mix

PLACES = 48
# Sets in a node that are compared one by one; larger nodes branch again.
LEAF = 250
# Sets in a node that branches within one task: signatures of 2 MB. Larger ones branch over all tasks.
IN_ONE_TASK = 20_000
# Members of a larger node that all others are compared with before it branches.
LEADS = 4
# Share of equal places from which a set counts as covered by a lead.
CLOSE = 0.9
# Further rounds of two branchings each; what still sits in a large node then agrees at so many
# places that it is taken for one group of candidates, without comparisons.
DEEPEST = 4
# Share of equal places from which two sets are checked exactly: 4 standard deviations below 0.8.
LIKELY = 0.57
# Elements of a candidate group that one task holds; larger groups are checked block against block.
BLOCK_ELEMENTS = 3_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = np.random.default_rng(12).integers(0, 2**32, PLACES, dtype=np.uint32)


def signatures(elements: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Signatures of non-empty sets of 64-bit hashes that lie one after another in `elements`."""
    low = (elements >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((len(starts), PLACES), np.uint32)
    for k in range(PLACES):
        smallest[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _TERMS[k], starts)
    # The smallest values are small: mix them, so that every bit of what is kept counts.
    kept = ((smallest * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2").tobytes()
    return [kept[i : i + 2 * PLACES] for i in range(0, len(kept), 2 * PLACES)]


def at_place(place: Column) -> Column:
    return F.substring("signature", place * 2 + 1, F.lit(2))


def branch(rows: DataFrame, share: float) -> DataFrame:
    """Deal the sets of each node to children by the minwise tokens that the node selects.

    A node selects one token, or two so often that sets with a similarity of `share` stay
    together in one child on average.
    """
    twice = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1000)) < int(1000 * (1 / share - 1))
    picks = F.when(twice, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    place = F.pmod(F.xxhash64("node", "pick"), F.lit(PLACES)).cast("int")
    return rows.withColumn("pick", F.explode(picks)).select(
        F.xxhash64("node", "pick", at_place(place)).alias("node"), "id", "signature"
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by `key`, cut so that no group is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
        if last or (held and held[-1][key].iloc[-1] != batch[key].iloc[0]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _centres(leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each place the value that most leads of a row share, and the share of places where each lead has it.

    Near copies of one text differ from each other twice as much as from that text, which is what
    their centre stands for.
    """
    votes = sum((leads == leads[:, k : k + 1]).astype(np.int8) for k in range(LEADS))
    centres = np.take_along_axis(leads, votes.argmax(axis=1)[:, None], axis=1)
    return centres, (leads == centres).mean(axis=2)


def _near(own: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of its leads each signature must be linked with, and whether they cover it."""
    equal = (own[:, None] == leads).mean(axis=2)
    centres, leads_equal = _centres(leads)
    # A centre counts only where it covers leads; the closest of them stands for it.
    central = np.where((leads_equal >= CLOSE).sum(axis=1) > 1, (own == centres[:, 0]).mean(axis=1), 0)
    near = equal >= LIKELY + CLOSE - 1
    near[np.arange(len(own)), leads_equal.argmax(axis=1)] |= central >= LIKELY + CLOSE - 1
    return near, np.maximum(equal.max(axis=1), central) >= CLOSE


def _branched(nodes: np.ndarray, members: np.ndarray, signature: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """What `branch` does, for nodes within a task."""
    again = np.flatnonzero(mix(nodes) % np.uint64(1000) < int(1000 * (1 / share - 1)))
    pick = np.repeat(np.array([1, 2], np.uint64), [len(nodes), len(again)])
    nodes, members = np.concatenate([nodes, nodes[again]]), np.concatenate([members, members[again]])
    picked = mix(nodes + pick)
    return mix(picked ^ mix(signature[members, picked % np.uint64(PLACES)].astype(np.uint64) + np.uint64(1))), members


def likely_links(nodes: np.ndarray, signature: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with likely similar signatures in the same node; `nodes` is sorted."""
    a, b, members = [], [], np.arange(len(nodes))
    for depth in range(DEEPEST + 1):
        _, starts, of, sizes = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
        large = sizes[of] > LEAF
        i, k = np.flatnonzero(~large), 0
        while len(i):
            k += 1
            i = i[i + k < len(nodes)]
            i = i[nodes[i] == nodes[i + k]]
            for part in np.array_split(i, len(i) // 50_000 + 1):
                u, v = members[part], members[part + k]
                likely = (signature[u] == signature[v]).mean(axis=1) >= LIKELY
                a.append(u[likely])
                b.append(v[likely])
        if not large.any():
            break
        starts, sizes, nodes, own = starts[of[large]], sizes[of[large]].astype(np.uint64), nodes[large], members[large]
        if depth == DEEPEST:
            a.append(own)
            b.append(members[starts])
            break
        leads = np.stack([members[starts + (mix(nodes + np.uint64(k)) % sizes).astype(np.int64)] for k in range(LEADS)], axis=1)
        near, covered = _near(signature[own], signature[leads])
        i, k = near.nonzero()
        a.append(own[i])
        b.append(leads[i, k])
        nodes, members = _branched(*_branched(nodes[~covered], own[~covered], signature, share), signature, share)
        order = np.argsort(nodes, kind="stable")
        nodes, members = nodes[order], members[order]
    return np.concatenate(a), np.concatenate(b)


def _likely_pairs(batches: Iterator[pd.DataFrame], share: float) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, "node"):
        ids = rows["id"].to_numpy()
        signature = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, PLACES)
        roots = joined_labels(len(ids), *likely_links(rows["node"].to_numpy().view(np.uint64), signature, share))
        moved = roots != np.arange(len(ids))
        yield pd.DataFrame({"u": ids[moved], "v": ids[roots[moved]]})


def _near_leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if not len(rows):
            continue
        own = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, PLACES)
        near, covered = _near(own, np.frombuffer(b"".join(rows["lead_signatures"]), "<u2").reshape(-1, LEADS, PLACES))
        # Leads that one set joins need no second set to join them: from then on, one link a set is enough.
        joined = pd.DataFrame(near).assign(node=rows["node"].to_numpy()).duplicated()
        links = [ids[n][:1] if j else ids[n] for ids, n, j in zip(rows["leads"], near, joined)]
        yield rows[["node", "id", "signature"]].assign(near=links, covered=covered)


def compared_with_leads(rows: DataFrame) -> DataFrame:
    """`rows` (node, id, signature) with links to leads of their node that they resemble, and whether one covers them.

    Two sets that are likely similar differ at a share of 1 - LIKELY of the places at most. If a
    lead covers one of them, the other differs from that lead at 1 - CLOSE more at most, which is
    what counts as near. So a covered set and all sets like it are linked through the lead, and it
    can leave the node: a large group of near copies is settled in one pass over its rows. The same
    holds for the centre of the leads, which covers near copies that the leads themselves miss.
    """
    firsts = [F.min(F.struct(F.xxhash64(F.lit(k), "id"), "id", "signature")).alias(f"lead{k}") for k in range(LEADS)]
    leads = rows.groupBy("node").agg(*firsts).select(
        "node",
        F.array(*[f"lead{k}.id" for k in range(LEADS)]).alias("leads"),
        F.concat(*[f"lead{k}.signature" for k in range(LEADS)]).alias("lead_signatures"),
    )
    return rows.join(leads, "node").mapInPandas(
        _near_leads, "node long, id long, signature binary, near array<long>, covered boolean"
    )


def candidate_groups(signed: DataFrame, nodes: DataFrame, share: float) -> DataFrame:
    """Columns id and component: groups that hold, with high recall, all links of their members.

    `signed` has a distinct id and a signature per set; `nodes` puts ids into first nodes.
    """
    leaves, groups, members = [], [], signed
    for depth in range(DEEPEST + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        shared = stored(nodes.select("node", "id").join(sizes.hint("shuffle_hash"), "node"))
        small = shared.filter(F.col("n") <= IN_ONE_TASK).groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        leaves.append(small.select(F.when(F.size("ids") > LEAF, F.col("node")).alias("own"), "ids"))
        large = shared.filter(F.col("n") > IN_ONE_TASK).select("node", "id")
        if large.isEmpty():
            break
        if depth == DEEPEST:
            first = large.groupBy("node").agg(F.min("id").alias("low"))
            groups.append(large.join(first, "node").select("id", "low"))
        else:
            members = members.join(large.select("id").distinct(), "id").checkpoint()
            compared = compared_with_leads(large.join(members, "id")).checkpoint()
            groups.append(compared.select("id", F.explode("near").alias("low")).filter("id != low"))
            rest = compared.filter(~F.col("covered")).select("node", "id", "signature")
            nodes = branch(branch(rest, share), share).checkpoint()
    # Similar sets meet in many nodes; nodes with the same members are compared once, unless they branch.
    leaf_rows = reduce(DataFrame.union, leaves).distinct().select(F.xxhash64("own", "ids").alias("node"), F.explode("ids").alias("id"))
    leaf_rows = leaf_rows.join(signed, "id").select("node", "id", "signature")
    pairs = leaf_rows.repartition("node").sortWithinPartitions("node").mapInPandas(
        lambda batches: _likely_pairs(batches, share), "u long, v long"
    )
    links = smallest_reachable(reduce(DataFrame.union, groups, pairs))
    return links.union(links.select("component", "component").distinct())


def linked(sets: list[np.ndarray], share: float) -> np.ndarray:
    """For each set the first one that it reaches over pairs with a similarity of `share` or more.

    Breadth first: each set is compared with all those not reached yet, so none is compared twice.
    """
    hundredths = round(100 * share)
    sizes = np.array([len(s) for s in sets])
    vocabulary, elements = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(vocabulary), bool)
    roots = np.full(len(sets), -1)
    left, rest = np.arange(len(sets)), elements
    queue: list[int] = []
    while len(left):
        if not queue:
            roots[left[0]] = left[0]
            queue, rest, left = [int(left[0])], rest[sizes[left[0]] :], left[1:]
            continue
        k = queue.pop()
        own = elements[bounds[k] : bounds[k + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[rest], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
        marked[own] = False
        near = 100 * common >= hundredths * (sizes[left] + sizes[k] - common)
        if near.any():
            roots[left[near]] = roots[k]
            queue += left[near].tolist()
            rest, left = rest[np.repeat(~near, sizes[left])], left[~near]
    return roots


def confirmed_groups(
    rows: DataFrame, groups: DataFrame, to_sets: Callable[[list[str]], list[np.ndarray]], share: float
) -> DataFrame:
    """Columns id and component, after an exact check of all pairs within each candidate group.

    `rows` has id, text and size (elements of its set); `to_sets` makes the full sets of texts.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "task"):
            ids, u, v = batch["id"].to_numpy(), [], []
            sets = to_sets(batch["text"].tolist())
            cuts = np.flatnonzero(np.diff(batch["task"].to_numpy(), prepend=0, append=0) != 0)
            cuts = np.unique([0, *cuts, len(ids)])
            for a, b in zip(cuts[:-1], cuts[1:]):
                roots = a + linked(sets[a:b], share)
                moved = np.flatnonzero(roots != np.arange(a, b))
                u.append(ids[a + moved])
                v.append(ids[roots[moved]])
            yield pd.DataFrame({"u": np.concatenate(u), "v": np.concatenate(v)})

    rows = rows.join(groups, "id")
    blocks = rows.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64("component", F.least(own, k), F.greatest(own, k)))
    dealt = rows.join(blocks, "component").select("id", "text", F.explode(others).alias("task"))
    return smallest_reachable(dealt.repartition("task").sortWithinPartitions("task").mapInPandas(check, "u long, v long"))
