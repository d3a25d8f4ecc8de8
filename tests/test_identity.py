from collections import defaultdict

from playtally.functions.ids import PLACEHOLDER_DEVICE_ID
from playtally.plans.identity.blocked import blocklist_link_distance
from playtally.plans.identity.persons import identity_clusters, person_level_actives
from tests.support.comparing import sorted_rows
from tests.support.graphs import reference_components, search
from tests.support.warehouses import run_sql, write_warehouse


def read_identity_observations(source):
    """Yield (co-occurring IDs, month) per row. Device IDs are strings; account IDs are integers."""
    rows = run_sql(
        source,
        """
        SELECT synthetic_id, user_id, CAST(date_trunc('month', event_day) AS DATE)
        FROM mobile_activity
        UNION SELECT NULL, user_id, CAST(date_trunc('month', login_time) AS DATE) FROM player_logins
        """,
    )
    for device, account, month in sorted_rows(rows):
        nodes = [device] if device and PLACEHOLDER_DEVICE_ID not in device else []
        nodes += [] if account is None else [account]
        if nodes:
            yield nodes, month


def links(source):
    return [(nodes[0], nodes[-1]) for nodes, _ in read_identity_observations(source)]


def get_device_ids(nodes):
    return sorted(node for node in nodes if isinstance(node, str))


def test_identity_clusters_match_reference_components(spark, source):
    expected = []
    for component in reference_components(links(source)):
        devices = get_device_ids(component)
        expected += [
            (d, devices[0], len(devices), len(component) - len(devices))
            for d in devices
        ]
    assert sorted_rows(identity_clusters(spark, source)) == sorted(expected)


def test_person_level_actives_match_reference_components(spark, source):
    component_by_node = {
        node: component
        for component in reference_components(links(source))
        for node in component
    }
    active_by_month = defaultdict(set)
    for nodes, month in read_identity_observations(source):
        if month is not None:
            active_by_month[month].update(nodes)

    expected = []
    for month, nodes in active_by_month.items():
        device_count = len(get_device_ids(nodes))
        person_count = len({component_by_node[n] for n in nodes})
        expected.append((month, device_count, len(nodes) - device_count, person_count))
    assert sorted_rows(person_level_actives(spark, source)) == sorted(expected)


def test_blocklist_link_distance_matches_reference_search(spark, source):
    edges = links(source)
    blocked_ids = {
        id
        for (id,) in sorted_rows(run_sql(source, "SELECT hold_back_id FROM blocklist"))
    }
    labels = search(
        edges, {device: device for device, _ in edges if device in blocked_ids}
    )
    expected = [(d, labels[d][0] // 2, labels[d][1]) for d in get_device_ids(labels)]
    assert sorted_rows(blocklist_link_distance(spark, source)) == expected


def test_links_shared_devices_and_accounts_but_ignores_placeholder_ids(spark, tmp_path):
    sign_ins = [
        *(("kiosk", account) for account in range(40)),
        *((f"phone-{account:02}", account) for account in range(40)),
        *((f"demo-{n:02}", 39) for n in range(40)),
        *((PLACEHOLDER_DEVICE_ID, account) for account in (0, 99)),
        ("stranger", 99),
    ]
    source = write_warehouse(
        tmp_path,
        mobile_activity=[
            {"synthetic_id": device, "user_id": user} for device, user in sign_ins
        ],
        blocklist=[
            {"hold_back_id": id} for id in ("phone-00", PLACEHOLDER_DEVICE_ID, None)
        ],
    )
    clusters = identity_clusters(spark, source).drop("synthetic_id").distinct()
    assert sorted_rows(clusters) == [("demo-00", 81, 40), ("stranger", 1, 1)]
    counts_by_hops = (
        blocklist_link_distance(spark, source)
        .groupBy("hops", "nearest_blocked_id")
        .count()
    )
    assert sorted_rows(counts_by_hops) == [
        (0, "phone-00", 1),
        (1, "phone-00", 1),
        (2, "phone-00", 79),
    ]
