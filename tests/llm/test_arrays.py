import numpy as np

from tillhouse.llm import arrays


def test_delta_encoding_round_trips_across_bit_widths_with_reordered_runs():
    runs = [
        [0],
        [5, 5, 132, 260],
        [2**32 - 1],
        *([2**bits - 1, 2 ** (bits + 1) - 1] for bits in range(1, 50)),
    ]
    encoded, offsets = arrays.delta_encode(
        np.concatenate(runs), arrays.bounds_of([len(run) for run in runs])
    )
    encoded_runs = np.split(encoded, offsets[1:-1])
    assert [len(encoded_run) for encoded_run in encoded_runs[:3]] == [1, 5, 5]

    decoded = arrays.delta_decode(
        np.concatenate(encoded_runs[::-1]),
        arrays.bounds_of([len(run) for run in runs[::-1]]),
    )
    assert decoded.tolist() == [value for run in runs[::-1] for value in run]
