"""Tests for settings files and run date ranges."""

from pathlib import Path

import pytest

from towerlake import Paths, Settings, Thresholds, run_dates


def read(folder: Path, toml_text: str) -> Settings:
    (folder / "settings.toml").write_text(
        f'{toml_text}\n[paths]\nroot = "lake"\nlanding = "inbox"\n'
    )
    return Settings.from_toml(str(folder / "settings.toml"))


def test_example_file_matches_defaults():
    example = Settings.from_toml(
        str(Path(__file__).parent.parent / "settings.example.toml")
    )
    assert example == Settings(Paths.under("s3a://example-bucket/towerlake"))


def test_file_overrides_only_specified_settings(tmp_path):
    settings = read(tmp_path, "[thresholds]\nmax_rejected_fraction = 0.2")
    assert settings.thresholds == Thresholds(max_rejected_fraction=0.2)
    assert (settings.paths.landing, settings.paths.silver) == ("inbox", "lake/silver")


@pytest.mark.parametrize(
    "text",
    [
        "retrys = 1",
        "retries = -1",
        'tie_break = ["data_volume_mb"]',
        '[feed]\nfile_pattern = "upload.csv"',
        "[thresholds]\nmax_rejected_fraction = 10",
        "[thresholds]\nsignal_strength_min = 0",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    with pytest.raises((TypeError, ValueError)):
        read(tmp_path, text)


def test_run_date_range_is_inclusive():
    assert run_dates.between("20240228", "20240301") == [
        "20240228",
        "20240229",
        "20240301",
    ]


@pytest.mark.parametrize("last", ["20240430", "20240532", "2024-05-02", "2024W186"])
def test_run_date_range_rejects_invalid_or_reversed_dates(last):
    with pytest.raises(ValueError):
        run_dates.between("20240501", last)
