"""Test rename suggestions for event parameter keys."""

import pytest

from eventfold.audits.queries import key_rename_suggestions
from eventfold.audits.renames import rename_suggestions
from eventfold.plans import Spec
from eventfold.sources.folder import DataFolder
from tests.helpers import event, make_log


def collect_suggestions(suggestions_df):
    return dict(suggestions_df.select("param_key", "known_key").collect())


def test_value_overlap_and_version_shift_disambiguate_similar_keys(spark):
    old_events = [event(levelNo=n, levelId=n + 100, colour="red") for n in range(9)]
    new_events = [
        event(levelNum=n, levelId=n + 100, column="7", weather=n) for n in range(9)
    ]
    log = make_log(
        spark,
        *old_events,
        *[{**row, "app_info": {"id": "app", "version": "2"}} for row in new_events],
    )
    (row,) = rename_suggestions(log, Spec(("levelId", "levelNo", "colour"))).collect()
    assert (row.param_key, row.known_key) == ("levelNum", "levelNo")
    assert (row.value_overlap, row.version_shift) == (1, 1)


def test_detects_renamed_keys_omitted_from_configuration(spark, folders):
    data = DataFolder(spark, folders["sf0.01"])
    held_out = {
        "ad_format": "adFormat",
        "placement_id": "placementId",
        "item_id": "itemId",
    }
    spec = Spec([key for key in data.key_spec.known_keys if key not in held_out])
    assert (
        held_out.items()
        <= collect_suggestions(rename_suggestions(data.grown_log, spec)).items()
    )


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_group_of_similar_unknown_keys_is_not_flagged_as_renames(
    spark, folders, folder
):
    suggestions = collect_suggestions(key_rename_suggestions(spark, folders[folder]))
    assert suggestions == {"Group_id": "group_id", "group_id ": "group_id"}


@pytest.mark.parametrize("n_keys", [9, 10, 50])
def test_detects_all_renames_with_shared_prefix_among_unrelated_unknown_keys(
    spark, n_keys
):
    renames = {f"level_stat{n}": f"levelStat{n}" for n in range(n_keys)}
    flags = {f"exp_flag_{n}": "true" for n in range(n_keys)}
    old_event = event(**dict.fromkeys(renames.values(), 1), **flags)
    new_event = event(**dict.fromkeys(renames, 1), **flags) | {
        "app_info": {"version": "2"}
    }
    spec = Spec(tuple(renames.values()), ignored_keys=("exp_flag_0",))
    assert (
        collect_suggestions(
            rename_suggestions(make_log(spark, *[old_event, new_event] * 9), spec)
        )
        == renames
    )
