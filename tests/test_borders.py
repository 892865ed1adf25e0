"""Bordered windows against a lookup of every cell; the windows are made up for this test."""

from __future__ import annotations

import random

import pytest

from tessera.operators.borders import buffer_windows


@pytest.mark.parametrize("pad", [1, 9])
def test_borders_come_from_the_smallest_covering_window(spark, pad):
    pick = random.Random(pad)
    places = [(0, 0, 8, 6), (8, 0, 5, 6), (0, 6, 8, 3), (10, 4, 6, 6), (8, 7, 3, 3), (30, 30, 2, 2)]
    windows = []
    for file_id, band in ((1, 1), (1, 2), (2, 1)):
        for col, row, width, height in places:
            cells = [pick.choice([None, float(pick.randint(0, 99))]) for _ in range(width * height)]
            windows.append((pick.randint(1, 10**9), file_id, band, col, row, width, height, cells))
    df = spark.createDataFrame(windows, "window_id long, file_id long, band int, col_off int, row_off int, width int, height int, cells array<double>")
    found = {r.window_id: r for r in buffer_windows(df, pad).collect()}
    assert len(found) == len(windows)
    for own in windows:
        window_id, file_id, band, col, row, width, height, _ = own
        expected = []
        for y in range(row - pad, row + height + pad):
            for x in range(col - pad, col + width + pad):
                over = [w for w in windows if w[1:3] == (file_id, band) and w[3] <= x < w[3] + w[5] and w[4] <= y < w[4] + w[6]]
                best = own if own in over else min(over, default=None)
                expected.append(best and best[7][(y - best[4]) * best[5] + x - best[3]])
        assert (found[window_id].width, found[window_id].height, found[window_id].cells) == (width + 2 * pad, height + 2 * pad, expected)
