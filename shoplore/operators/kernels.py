"""The numeric inner loops that run inside tasks, each on one Arrow batch at a time."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks receive these functions with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarities that agree at this precision are ties.
SIMILARITY_PRECISION = 1e-9

# Rounding cannot lift a dot product above the product of the two lengths by this share.
ROUNDING_MARGIN = 1e-12

_CHUNK_ITEMS = 256
_LOWEST_IDS = 32
_SOLVER_BATCH_SIZE = 10_000
_NO_ITEM = np.iinfo(np.int64).max

# Item ids in ascending order, their vectors as columns, and the greatest length and lowest id from this chunk on.
Chunk = tuple[np.ndarray, np.ndarray, float, int]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles with one row each."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """`values` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def chunk_items(items: pa.Table) -> list[Chunk]:
    """Arrange item vectors for `best_items`: the longest first, since only they can score high."""
    if not items.num_rows:
        return []
    items = items.sort_by("item_int")
    ids = items["item_int"].to_numpy()
    vectors = to_matrix(items["features"])
    lengths = np.linalg.norm(vectors, axis=1)
    # An all-zero user ties on every item and gets the lowest ids. With those in front, it stops early too.
    order = np.argsort(
        np.where(np.arange(len(ids)) < _LOWEST_IDS, -np.inf, -lengths), kind="stable"
    )
    longest_left = np.maximum.accumulate(lengths[order][::-1])[::-1]
    lowest_left = np.minimum.accumulate(ids[order][::-1])[::-1]
    chunks = []
    for start in range(0, len(ids), _CHUNK_ITEMS):
        members = np.sort(order[start : start + _CHUNK_ITEMS])
        chunks.append(
            (
                ids[members],
                vectors[members].T.copy(),
                longest_left[start],
                lowest_left[start],
            )
        )
    return chunks


def best_items(
    users: pa.RecordBatch, chunks: list[Chunk], k: int, slack: float = 0.0
) -> pa.RecordBatch:
    """Replace the users' `features` and `excluded` items by their `k` `best` items, ties to the lower id.

    A dot product cannot exceed the product of the two lengths, so a user is finished as soon as no remaining item is
    long enough to enter the list. With a `slack`, that bound is lowered by this share of itself.
    """
    vectors = to_matrix(users["features"])
    reach = np.linalg.norm(vectors, axis=1) * (1 + ROUNDING_MARGIN - slack)
    barred_ids = users["excluded"].flatten().to_numpy()
    barred_rows = users["excluded"].value_parent_indices().to_numpy()
    best_ids = np.full((len(vectors), k), _NO_ITEM)
    best_scores = np.full((len(vectors), k), -np.inf)

    for ids, columns, longest, lowest_id in chunks:
        bound, last = reach * longest, best_scores[:, -1]
        unfinished = (bound > last) | ((bound == last) & (lowest_id < best_ids[:, -1]))
        if not unfinished.any():
            break
        scores = _dot_products(vectors[unfinished], columns)
        barred = unfinished[barred_rows] & np.isin(barred_ids, ids)
        scores[
            np.cumsum(unfinished)[barred_rows[barred]] - 1,
            np.searchsorted(ids, barred_ids[barred]),
        ] = -np.inf

        contends = scores.max(axis=1) >= last[unfinished]
        rows = np.flatnonzero(unfinished)[contends]
        places, top_scores = _take_top_k(scores[contends], k)
        all_ids = np.hstack([best_ids[rows], ids[places]])
        all_scores = np.hstack([best_scores[rows], top_scores])
        kept = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best_ids[rows] = np.take_along_axis(all_ids, kept, axis=1)
        best_scores[rows] = np.take_along_axis(all_scores, kept, axis=1)

    found = np.isfinite(best_scores)
    entries = pa.StructArray.from_arrays(
        [best_ids[found], best_scores[found]], ["item_int", "prediction"]
    )
    return users.append_column(
        "best", to_list_array(entries, found.sum(axis=1))
    ).drop_columns(["features", "excluded"])


def _dot_products(vectors: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Unlike a matrix product, this adds every score's terms in the same order, so equal vectors tie exactly."""
    scores = np.zeros((len(vectors), columns.shape[1]))
    for start in range(0, len(vectors), _CHUNK_ITEMS):
        rows = slice(start, start + _CHUNK_ITEMS)
        for tastes, traits in zip(vectors[rows].T, columns):
            scores[rows] += tastes[:, None] * traits
    return scores


def _take_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(scores))
    places = np.empty((len(scores), k), np.intp)
    values = np.empty((len(scores), k))
    for rank in range(k):
        places[:, rank] = scores.argmax(axis=1)
        values[:, rank] = scores[rows, places[:, rank]]
        scores[rows, places[:, rank]] = -np.inf
    return places, values


def nearest_by_hot_groups(members: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """For each of `members` (`member`, `size`, `giants`), the `k` `others` with the highest cosine by shared giants.

    Two members share no more giants than either has. So the others are taken in chunks, the most promising first, and
    a member passes over every chunk that cannot beat its list, ties included.
    """
    others = others.sort_by([("member", "descending")])
    count = others.num_rows
    itself = pc.index_in(members["member"], others["member"]).fill_null(-1).to_numpy()
    sizes, other_sizes = (
        side["size"].to_numpy().astype(np.float64) for side in (members, others)
    )
    giants, other_giants = (
        pc.list_value_length(side["giants"]).to_numpy() for side in (members, others)
    )
    used = pc.unique(pc.list_flatten(members["giants"]))
    flags = _indicator_matrix(members["giants"], used)
    promise = other_giants / np.sqrt(other_sizes)

    def merit(similarity: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (
            np.floor(similarity / SIMILARITY_PRECISION + 0.5).astype(np.int64) * count
            + places
        )

    best = np.full((members.num_rows, k), -1)
    order = np.argsort(promise, kind="stable")[::-1]
    for start in range(0, count, _CHUNK_ITEMS):
        chunk = order[start : start + _CHUNK_ITEMS]
        bound = np.minimum(
            promise[chunk[0]], giants / np.sqrt(other_sizes[chunk].min())
        ) / np.sqrt(sizes)
        rows = np.flatnonzero(
            merit(bound * (1 + 1e-12), chunk.max()) > best.min(axis=1)
        )
        if len(rows):
            shared = (
                flags[rows] @ _indicator_matrix(others["giants"].take(chunk), used).T
            )
            merits = merit(
                shared / np.sqrt(sizes[rows, None] * other_sizes[chunk]), chunk
            )
            merits[(shared == 0) | (itself[rows, None] == chunk)] = -1
            best[rows] = np.partition(np.hstack([best[rows], merits]), -k, axis=1)[
                :, -k:
            ]
    rows, ranks = np.nonzero(best >= 0)
    places = best[rows, ranks] % max(count, 1)
    return pa.table(
        {"member": members["member"].take(rows), "other": others["member"].take(places)}
    )


def _indicator_matrix(lists: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Which of `values` each list holds, as a matrix of zeros and ones."""
    lists = lists.combine_chunks()
    flags = np.zeros((len(lists), len(values) + 1), np.float32)
    flags[
        lists.value_parent_indices(),
        pc.index_in(lists.flatten(), values).fill_null(len(values)),
    ] = 1
    return flags[:, :-1]


def solve_nonnegative_qp(quadratic: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """For each positive definite A and vector b of a stack, the x >= 0 that minimizes x'Ax - 2b'x.

    Principal pivoting: solve for the free values, then swap those that break the optimality conditions. Swapping all
    at once is fast but may cycle, so stragglers swap only their first, which always ends (Murty, 1974).
    """
    size = linear.shape[1]
    solution, free = np.zeros_like(linear), linear > 0
    unsolved, steps = np.arange(len(linear)), 0
    while unsolved.size:
        a = quadratic[unsolved]
        b = linear[unsolved]
        is_free = free[unsolved]
        reduced = np.where(is_free[:, :, None] & is_free[:, None, :], a, np.eye(size))
        x = np.linalg.solve(reduced, (b * is_free)[:, :, None])[:, :, 0]
        slope = np.einsum("nij,nj->ni", a, x) - b
        broken = np.where(
            is_free, x < 0, slope < -1e-11 * np.abs(b).max(axis=1, keepdims=True)
        )
        if steps >= size:
            broken &= np.cumsum(broken, axis=1) == 1
        solution[unsolved], free[unsolved] = x, is_free ^ broken
        unsolved = unsolved[broken.any(axis=1)]
        steps = steps + 1
    return solution


def solve_nonnegative(problems: pa.RecordBatch, shared: np.ndarray) -> pa.RecordBatch:
    """Replace each row's least-squares terms by the best non-negative `features` and their `loss`.

    The loss is x'Ax - 2 `linear`'x + `constant`. A has the upper triangle `quadratic` + `shared`, row by row, and
    `ridge` more on its diagonal.
    """
    linear = to_matrix(problems["linear"])
    count, size = linear.shape
    quadratic = _build_symmetric_matrices(
        to_matrix(problems["quadratic"]) + shared, problems["ridge"].to_numpy(), size
    )
    x = solve_nonnegative_qp(quadratic, linear)
    loss = (
        np.einsum("ni,nij,nj->n", x, quadratic, x)
        - 2 * (linear * x).sum(axis=1)
        + problems["constant"].to_numpy()
    )
    solved = problems.append_column(
        "features", to_list_array(pa.array(x.ravel()), np.full(count, size))
    )
    return solved.append_column("loss", pa.array(loss)).drop_columns(
        ["quadratic", "linear", "constant", "ridge"]
    )


def _build_symmetric_matrices(
    triangles: np.ndarray, ridges: np.ndarray, size: int
) -> np.ndarray:
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(triangles), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    return matrices + ridges[:, None, None] * np.eye(size)


def solve_block(
    ratings: pa.Table,
    vectors: pa.Table,
    shared: np.ndarray,
    regularization: float,
    blocks: int,
) -> pa.Table:
    """For each `key` of some ratings, its home block and the best non-negative `features` for these ratings.

    A key that `is_split` has further ratings elsewhere, so it also gets its `terms`. Those of all other keys are
    solved and forgotten a few thousand at a time.
    """
    ratings = ratings.sort_by("key")
    vectors = vectors.sort_by("key")
    partner_keys = vectors["key"].to_numpy()
    starts = np.unique(ratings["key"], return_index=True)[1][::_SOLVER_BATCH_SIZE]
    solved = []
    for start, end in pairwise([*starts, ratings.num_rows]):
        piece = ratings[start:end]
        keys, firsts, owners = np.unique(
            piece["key"], return_index=True, return_inverse=True
        )
        partners = to_matrix(
            vectors["features"].take(np.searchsorted(partner_keys, piece["partner"]))
        )
        terms = _least_squares_terms(
            owners, piece["strength"].to_numpy().astype(np.float64), partners.T.copy()
        )
        is_split = piece["is_split"].to_numpy()[firsts]
        columns = {
            "block": (keys % blocks).astype(np.int32),
            "key": keys,
            "features": _to_feature_array(
                _solve_factors(terms, shared, regularization)
            ),
            "terms": to_list_array(
                pa.array(terms[is_split].ravel()), is_split * terms.shape[1]
            ),
        }
        solved.append(pa.table(columns))
    return pa.concat_tables(solved)


def finalize_block(
    solved: pa.Table, routes: pa.Table, shared: np.ndarray, regularization: float
) -> pa.Table:
    """Add to the `routes` of a home block, one per key, their `features`. A split key's come from all its `terms`."""
    solved = solved.sort_by("key")
    keys, firsts = np.unique(solved["key"], return_index=True)
    features = to_matrix(solved["features"].take(firsts))
    parts = solved.filter(pc.greater(pc.list_value_length(solved["terms"]), 0))
    if parts.num_rows:
        split_keys, starts = np.unique(parts["key"], return_index=True)
        sums = np.add.reduceat(to_matrix(parts["terms"]), starts)
        features[np.searchsorted(keys, split_keys)] = _solve_factors(
            sums, shared, regularization
        )
    needed_in = routes.sort_by("key")["needed_in"].cast(pa.list_(pa.int32()))
    return pa.table(
        {"key": keys, "features": _to_feature_array(features), "needed_in": needed_in}
    )


def _least_squares_terms(
    owners: np.ndarray, strengths: np.ndarray, partners: np.ndarray
) -> np.ndarray:
    """A row for each owner of ratings: the quadratic terms, the linear ones and a count."""
    pairs = zip(*np.triu_indices(len(partners)))
    quadratic = [
        np.bincount(owners, strengths * partners[one] * partners[other])
        for one, other in pairs
    ]
    linear = [np.bincount(owners, (1 + strengths) * values) for values in partners]
    return np.column_stack([*quadratic, *linear, np.bincount(owners)])


def _solve_factors(
    terms: np.ndarray, shared: np.ndarray, regularization: float
) -> np.ndarray:
    quadratic = terms[:, : len(shared)]
    linear = terms[:, len(shared) : -1]
    counts = terms[:, -1]
    return solve_nonnegative_qp(
        _build_symmetric_matrices(
            quadratic + shared, regularization * counts, linear.shape[1]
        ),
        linear,
    )


def _to_feature_array(vectors: np.ndarray) -> pa.Array:
    count, size = vectors.shape
    return to_list_array(
        pa.array(vectors.ravel().astype(np.float32)), np.full(count, size)
    )
