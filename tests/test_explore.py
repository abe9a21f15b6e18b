from tablelens.plans.explore import Exploration, explore_sections, write_exploration

from sample_tables import rows

PLAN = Exploration(target="SalePrice", box_by="CentralAir", mean_by="MSZoning")


def test_houses_exploration_sizes(spark, houses):
    sizes = dict(rows(write_exploration(spark, houses, PLAN)))
    assert sizes == {
        "loaded": 10,
        "missing_report": 5,
        "unpriced": 2,
        "priced": 8,
        "histogram": 60,
        "correlation": 5,
        "box_stats": 2,
        "outliers": 1,
        "filtered": 1,
        "group_means": 3,
    }


def test_sections_see_the_right_rows(houses):
    sections = explore_sections(houses, PLAN)
    assert rows(sections["filtered"], "Id") == [(6,)]
    # The missing report is taken before cleaning: SalePrice shows its two gaps.
    assert ("SalePrice", 2, 20.0) in rows(sections["missing_report"])
