"""In-memory version of the bisection in ``operators.splits``, for step ranges whose rows fit in one task."""

import numpy as np
import pyarrow as pa

from coterie.kernels.blocks import label_connected_components

ColumnArrays = dict[str, np.ndarray]


def to_single_steps(table: pa.Table) -> pa.Table:
    """Bisect the step ranges until ``low`` equals ``high`` in every row."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    while (columns["low"] < columns["high"]).any():
        columns = _halve(columns)
    return pa.table(columns)


def _halve(columns: ColumnArrays) -> ColumnArrays:
    low, high = columns["low"], columns["high"]
    mid = (low + high) // 2 + 1
    is_upper = columns["step"] >= mid
    component, size, volume = (
        np.append(columns[f"u{x}"], columns[f"v{x}"]) for x in ("", "_size", "_volume")
    )
    keys = np.tile(low, 2) * (component.max() + 1) + component
    _, first_idx, node_ids = np.unique(keys, return_index=True, return_inverse=True)
    endpoints = node_ids.reshape(2, -1)
    labels = label_connected_components(len(first_idx), *endpoints[:, is_upper])
    restored_degree = np.bincount(
        endpoints[:, is_upper].ravel(), minlength=len(first_idx)
    )
    merged_attrs = {
        "": component[first_idx],
        "_size": np.bincount(labels, size[first_idx]).astype(np.int64),
        "_volume": np.bincount(labels, volume[first_idx] + restored_degree).astype(
            np.int64
        ),
    }

    is_connected = ~is_upper & (labels[endpoints[0]] == labels[endpoints[1]])
    lower_mask = ~is_upper & ((columns["step"] > 0) | ~is_connected)
    lower = columns | {"high": mid - 1, "cut": columns["cut"] * ~is_connected}
    lower |= {
        prefix + x: merged_attrs[x][labels[nodes]]
        for prefix, nodes in zip("uv", endpoints)
        for x in merged_attrs
    }
    upper_mask = is_upper | is_connected & (columns["cut"] > 0)
    upper = columns | {"low": mid, "step": columns["step"] * is_upper}
    return {
        name: np.append(lower[name][lower_mask], upper[name][upper_mask])
        for name in columns
    }
