from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerlift import DateRange, RunConfig


def test_window_covers_run_date_and_previous_56_days():
    config = RunConfig(date(2025, 2, 5))
    assert config.window == DateRange(date(2024, 12, 11), date(2025, 2, 5))
    assert config.earlier_window == DateRange(date(2024, 10, 15), date(2024, 12, 10))


def test_month_slices_are_clipped_and_cross_year_boundary():
    assert DateRange.trailing(date(2001, 1, 20), 56).months() == [
        DateRange(date(2000, 11, 25), date(2000, 11, 30)),
        DateRange(date(2000, 12, 1), date(2000, 12, 31)),
        DateRange(date(2001, 1, 1), date(2001, 1, 20)),
    ]


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(0, 800))
def test_month_slices_cover_each_day_exactly_once(start_date, offset_days):
    period = DateRange(start_date, start_date + timedelta(days=offset_days))
    assert [day for month in period.months() for day in month.days()] == period.days()
    assert all(month.first.month == month.last.month for month in period.months())


def test_history_shorter_than_window_limits_attribution_but_not_population():
    config = RunConfig(date(2024, 3, 10))
    assert config.attributed_days == config.history
    assert config.needed_days == config.window


@pytest.mark.parametrize(
    "setting",
    [
        {"lookback_days": -1},
        {"segments": 0},
        {"segments": 1_001},
        {"starts": 0},
        {"history_start": date(2030, 1, 1)},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        RunConfig(date(2025, 2, 5), **setting)
