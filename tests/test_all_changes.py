import pytest

from vitrine import jobs
from vitrine.plans.journal import Journal
from vitrine.sources.tables import read_table


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path):
    built = []

    def first(work):
        built.append(work)
        return {"a": spark.range(3), "b": spark.range(5)}

    def broken(work):
        # One table is written before the stage stops.
        return {"c": spark.range(2), "d": spark.range(2).selectExpr("raise_error('stopped') AS id")}

    root = str(tmp_path / "state")
    assert Journal(spark, root).stage("one", first)["b"].count() == 5
    with pytest.raises(Exception, match="stopped"):
        Journal(spark, root).stage("two", broken)
    again = Journal(spark, root)
    assert again.stage("one", first)["a"].count() == 3 and len(built) == 1
    assert again.stage("two", lambda work: {"c": spark.range(7)})["c"].count() == 7
    assert Journal(spark, root).stage("two", broken)["c"].count() == 7


def test_final_assessments_follow_from_the_accepted_requests(spark, sf001, tmp_path):
    root = str(tmp_path / "state")
    final = jobs.apply_all_change_logs(spark, sf001, root)
    got = {r.id: r for r in final.collect()}
    assert {r.id: r for r in jobs.apply_all_change_logs(spark, sf001, root).collect()} == got

    tables = {name: Journal(spark, root).stage(name, None) for name in ("accounts", "catalogues", "assessments")}
    accepted = {r.seq for r in tables["assessments"]["outcomes"].where("status = 'accepted'").collect()}
    names = {(r.id, r.username) for r in tables["accounts"]["accounts"].collect() if r.is_active is not False}
    titles = {(t.capitalize(), r.id): r.title for t in ("movies", "games", "songs", "books") for r in tables["catalogues"][t].collect()}
    stored = read_table(spark, sf001, "assessments").collect()
    rows = {(r.category, r.id_number, r.created_by): [r.id, r.db_record, None] for r in stored}
    next_id = max(r.id for r in stored) + 1
    requests = {r.seq: r for r in read_table(spark, sf001, "assessment_changes").collect()}
    for seq in sorted(accepted):
        r = requests[seq]
        assert (r.actor_id, r.actor) in names
        owner = r.actor if r.action == "insert" else r.owner or r.actor
        key = (r.category.strip().capitalize(), r.id_number, owner)
        if r.action == "insert":
            assert key not in rows
            rows[key], next_id = [next_id, titles[key[:2]], seq], next_id + 1
        elif r.action == "patch":
            rows[key][2] = seq
        else:
            del rows[key]
    expected = {i: (*key, record, titles.get(key[:2]), seq) for key, (i, record, seq) in rows.items()}
    assert {i: (r.category, r.id_number, r.created_by, r.db_record, r.title, r.last_seq) for i, r in got.items()} == expected
