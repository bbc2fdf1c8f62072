"""One tile of the Jaccard join's matrix product, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PANEL_CELLS = 1 << 20

CooEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _to_coo_entries(
    strip: pa.Table, columns: str, weights: str | None = None
) -> CooEntries:
    """Row, column and value of each entry of a sparse matrix that is stored as lists."""
    rows = np.repeat(
        np.arange(len(strip)), pc.list_value_length(strip[columns]).to_numpy()
    )
    values = (
        pc.list_flatten(strip[weights]).to_numpy() if weights else np.ones(len(rows))
    )
    return rows, pc.list_flatten(strip[columns]).to_numpy(), values


def sparse_product(
    left: CooEntries, right: CooEntries, shape: tuple[int, int]
) -> np.ndarray:
    """``left`` times the transpose of ``right``, added up over dense panels of the columns that both sides use."""
    common = np.intersect1d(left[1], right[1])
    width = max(_PANEL_CELLS // max(shape), 1)
    product = np.zeros(shape)
    for start in range(0, len(common), width):
        wanted, panels = common[start : start + width], []
        for (rows, columns, values), height in zip((left, right), shape):
            near = np.flatnonzero((columns >= wanted[0]) & (columns <= wanted[-1]))
            places = np.searchsorted(wanted, columns[near])
            used = wanted[places] == columns[near]
            panels.append(np.zeros((height, len(wanted))))
            panels[-1][rows[near[used]], places[used]] = values[near[used]]
        product += panels[0] @ panels[1].T
    return product


def _label_components(count: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``count`` vertices, the lowest one that the edges connect it with."""
    roots = np.arange(count)
    while np.any(apart := roots[ones] != roots[others]):
        ones, others = ones[apart], others[apart]
        np.minimum.at(
            roots,
            np.maximum(roots[ones], roots[others]),
            np.minimum(roots[ones], roots[others]),
        )
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots


def find_tile_links(tile: pa.Table, percent: int, count: bool) -> pa.Table:
    """Multiply the strips ``low`` and ``high`` of an anchor's rows; they may be the same strip.

    Returns the key of each row with a link as ``src``, with the lowest key that it is connected to here as ``dst`` and,
    if asked to ``count``, the documents that it is ``linked`` to. Rows can meet at several anchors, and their link
    counts only at the lowest of these.
    """
    tile = tile.sort_by("key")
    keys, sizes, copies, strips = (
        tile[name].to_numpy() for name in ("key", "size", "copies", "strip")
    )
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    lefts = np.flatnonzero(strips == low)
    rights = np.flatnonzero(strips == high)
    left_sizes = sizes[lefts, None]
    right_sizes = sizes[None, rights]
    similar = 100 * np.minimum(left_sizes, right_sizes) >= percent * np.maximum(
        left_sizes, right_sizes
    )
    if low == high:
        similar = np.triu(similar, 1)

    linked = np.zeros(len(keys), np.int64)
    if similar.any():
        left, right = tile.take(lefts), tile.take(rights)
        overlaps = sparse_product(
            _to_coo_entries(left, "columns", "weights"),
            _to_coo_entries(right, "columns"),
            similar.shape,
        )
        similar &= 100 * overlaps >= percent * (left_sizes + right_sizes - overlaps)
    if count and similar.any():
        rows, anchors, _ = _to_coo_entries(left, "anchors")
        met_before = sparse_product(
            (rows, anchors, anchors < anchor),
            _to_coo_entries(right, "anchors"),
            similar.shape,
        )
        counted = similar & (met_before == 0)
        linked[lefts] += counted @ copies[rights]
        linked[rights] += copies[lefts] @ counted

    ones, others = np.nonzero(similar)
    roots = _label_components(len(keys), lefts[ones], rights[others])
    has_link = np.bincount(roots, minlength=len(keys))[roots] > 1
    return pa.table(
        {
            "src": keys[has_link],
            "dst": keys[roots[has_link]],
            "linked": linked[has_link],
        }
    )
