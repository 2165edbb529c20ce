"""Two constructs that SQL on arrays lacks: a local name, and a running value."""

# Appending copies an array, so results are gathered in blocks of this many.
_BLOCK_SIZE = 128


def let(name: str, value: str, body: str) -> str:
    """SQL for `body`, in which `name` stands for `value` and is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, step: str) -> str:
    """SQL for the integer before each of `values`. It starts at 0, and `step` gives the next one.

    `step` refers to `state.so_far` and to `value`.
    """
    is_full = f"size(state.block) = {_BLOCK_SIZE}"
    latest = "array(state.so_far)"
    return f"""aggregate(
        {values},
        struct(0 AS so_far, array()::array<int> AS block, array()::array<array<int>> AS blocks),
        (state, value) -> struct(
            {step} AS so_far,
            if({is_full}, {latest}, state.block || {latest}) AS block,
            if({is_full}, state.blocks || array(state.block), state.blocks) AS blocks),
        state -> flatten(state.blocks) || state.block)"""
