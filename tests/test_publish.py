"""Changes of the fact table that fail, or are stopped, at each step of publishing."""

import datetime as dt

import pytest

from ledgerflow.plans import jobs, publish, warehouse
from rows import fact_frame, fact_row, staged_frame

MARCH, APRIL, MAY = (dt.date(2024, m, 5) for m in (3, 4, 5))


class Stopped(BaseException):
    """Stands for a job that is killed."""


def rows_of(spark, table):
    return sorted((tuple(r) for r in warehouse.read_fact_table(spark, table).collect()), key=str)


def staged(spark):
    return staged_frame(spark, [(1, MARCH, fact_row("A", "9.00", date=APRIL)), (2, APRIL, fact_row("C", "8.00", date=MAY))])


CHANGES = {
    "upsert": lambda spark, table: warehouse.upsert_rows(spark, table, staged(spark)),
    "reload": lambda spark, table: warehouse.replace_date(spark, table, MARCH, staged(spark)),
    "rewrite": lambda spark, table: warehouse.clustered_rewrite(spark, table),
    "backfill": lambda spark, table: jobs.backfill_replay(spark, table, staged(spark), f"{table}-progress"),
}


def fail_at(monkeypatch, step):
    """Make the given move fail; the first one puts the journal in place."""
    moves, move = [], publish.move

    def failing(*args):
        moves.append(args)
        if len(moves) == step:
            raise Stopped
        move(*args)

    monkeypatch.setattr(publish, "move", failing)


@pytest.mark.parametrize("stopped", [False, True])
@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_every_step_can_fail(spark, scratch, monkeypatch, step, stopped):
    def write(path, text):
        publish._write(spark, f"{path}/file", text)

    def state():
        return {n: publish._read(spark, f"{table}/{n}/file") for n in publish.subfolders(spark, table) if n != publish.HIDDEN}

    table = f"{scratch}/table"
    folder = publish.new_folder(table)
    for path, text in ((f"{table}/a", "old a"), (f"{table}/b", "old b"), (f"{folder}/a", "new a"), (f"{folder}/c", "new c")):
        write(path, text)
    changes = [(f"{folder}/a", f"{table}/a"), (None, f"{table}/b"), (f"{folder}/c", f"{table}/c")]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_at(patch, step)
        if stopped or step == 1:
            patch.setattr(publish, "undo", lambda *args: None)
        publish.publish(spark, folder, changes)
    publish.recover(spark, table)
    assert state() == {"a": "old a", "b": "old b"}
    folder = publish.new_folder(table)
    write(f"{folder}/a", "new a")
    publish.publish(spark, folder, [(f"{folder}/a", f"{table}/a"), (None, f"{table}/b")])
    assert state() == {"a": "new a"}


@pytest.mark.parametrize("name", CHANGES)
def test_a_stopped_change_can_be_repeated(spark, scratch, monkeypatch, name):
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("A", "1.00", date=MARCH), fact_row("B", "2.00", date=APRIL)]))
    old = rows_of(spark, table)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_at(patch, 3)
        patch.setattr(publish, "undo", lambda *args: None)
        CHANGES[name](spark, table)
    # Some folders are new and some old now: no reader may take that for the table.
    with pytest.raises(RuntimeError, match="stopped"):
        rows_of(spark, table)
    if name == "backfill":
        publish.recover(spark, table)
        assert rows_of(spark, table) == old
    CHANGES[name](spark, table)
    got = {(r[0], str(r[4])) for r in rows_of(spark, table)}
    # The backfill's later run is that of 5 April, and reloads the date of both A and B.
    unlike = {"rewrite": {("A", "1.00"), ("B", "2.00")}, "backfill": {("C", "8.00")}}
    assert got == unlike.get(name, {("A", "9.00"), ("B", "2.00"), ("C", "8.00")})


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_a_reader_never_sees_half_a_change(spark, scratch, monkeypatch, step):
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("A", "1.00", date=MARCH), fact_row("B", "2.00", date=APRIL)]))
    old = rows_of(spark, table)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_at(patch, step)
        patch.setattr(publish, "undo", lambda *args: None)
        CHANGES["upsert"](spark, table)
    try:
        assert rows_of(spark, table) == old
    except RuntimeError as error:
        assert "repeat that change" in str(error)


def test_a_run_date_staged_late_is_an_error(spark, scratch):
    table = f"{scratch}/fact"
    jobs.backfill_replay(spark, table, staged(spark).where("stage_seq = 2"), f"{scratch}/progress")
    with pytest.raises(ValueError, match="2024-03-05"):
        jobs.backfill_replay(spark, table, staged(spark), f"{scratch}/progress")
