"""Tables of people and links grow with the events, so no join may collect them on the driver."""

import os
import re

import pytest

from adsight.plans import audience, profiles
from adsight.sources.tables import read_table


def erase_some(spark, data_dir):
    return profiles.person_data_erase(spark, data_dir, read_table(spark, data_dir, "profile_cells").select("user_id").where("user_id like '%7'"))


@pytest.mark.parametrize("job", [
    profiles.identity_components,
    profiles.person_members,
    profiles._person_cells,
    profiles.person_bridge_ids,
    audience.advertiser_reach_report,
    audience.audience_select,
    erase_some,
])
def test_people_are_never_broadcast(spark, data_root, job):
    found = job(spark, os.path.join(data_root, "sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert not re.search(r"BroadcastHashJoin \[(id|n|component|user_id|person_id)#", plan)
