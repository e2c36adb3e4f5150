"""Aggregate tables of two patches: contents, rebuilding one, and what readers may ask for."""

from __future__ import annotations

import tempfile

import pytest

from matchlens.plans import repository_jobs
from matchlens.sources.patch_repository import PatchRepository
from tests.support import assert_same_rows, data_dir, duck

KEY = ["patch", "granularity", "team_position"]


def test_contents_of_both_patches(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        got = repository_jobs.patch_repository_build(spark, folder)
        assert_same_rows(got, duck(folder, repository_jobs.PATCH_REPOSITORY_SQL), KEY)


def test_building_one_patch_leaves_the_other(spark):
    folder = data_dir("sf0.001")
    repository = PatchRepository(spark, tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(ValueError, match="no tables of patch '15.5'"):
        repository.table("15.5", "champion_x_role")
    repository_jobs.publish_patch(repository, folder, "15.5")
    before = repository.builds()
    rows = {tuple(r) for r in repository.table("15.5", "champion_x_role").collect()}
    for _ in range(2):
        repository_jobs.publish_patch(repository, folder, "15.6")
    assert repository.builds()["15.5"] == before["15.5"]
    assert {tuple(r) for r in repository.table("15.5", "champion_x_role").collect()} == rows
    top = repository.table("15.6", "champion_x_role", "TOP")
    assert {r.team_position for r in top.collect()} == {"TOP"}
    with pytest.raises(ValueError, match="unknown granularity 'by_day'"):
        repository.table("15.6", "by_day")
    with pytest.raises(ValueError, match="lacks"):
        repository.publish("15.6", {"champion_x_role": top})


def test_changes_between_patches(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        assert_same_rows(repository_jobs.patch_over_patch_delta(spark, folder), duck(folder, repository_jobs.PATCH_DELTA_SQL),
                         ["champion_id", "champion_name", "team_position"])
