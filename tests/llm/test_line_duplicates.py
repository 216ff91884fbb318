from driftline.llm import line_duplicates
from driftline.llm.line_duplicates import without_repeated_lines

DOCS = "doc_id long, text string, line string, id string"


def test_first_line_of_each_group_stays(spark):
    notice = "Subscribe to our weekly letter for more stories like this one, every Friday morning"
    rows = [
        (1, f"A first line that stands alone.\n{notice}.", "a", "b"),
        (2, f"{notice.upper()}!\n\nSomething else entirely, said once.", None, None),
        (3, f"{notice}", "a", "b"),
        (4, None, "a", "b"),
        (5, "", "a", "b"),
        (6, "\n \n", "a", "b"),
        (7, "ab\nab\nac", "a", "b"),
        (8, "x" * 50_000 + "\nend of a very long text", "a", "b"),
    ]
    found = {r["doc_id"]: r for r in without_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert {i: (r["text"], r["n_removed"]) for i, r in found.items()} == {
        1: (rows[0][1], 0),
        2: ("\nSomething else entirely, said once.", 1),
        3: ("", 1),
        4: (None, 0),
        5: ("", 0),
        6: ("\n \n", 0),
        7: ("ab\nac", 1),
        8: (rows[7][1], 0),
    }
    assert found[1]["line"] == "a" and found[1]["id"] == "b"


def test_only_a_tab_left_and_a_column_of_the_same_name(spark):
    line = "The same line stands in both of these documents"
    docs = spark.createDataFrame([(1, line, 7), (2, f"{line}\n\t", 7)], "doc_id long, text string, n_removed long")
    assert {tuple(r) for r in without_repeated_lines(docs).select("doc_id", "text", "n_removed").collect()} == {(1, line, 0), (2, "", 1)}


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).isEmpty()


def test_texts_are_cut_into_lines_once(spark, monkeypatch):
    calls, describe = [], line_duplicates._describe
    monkeypatch.setattr(line_duplicates, "_describe", lambda *given, **named: calls.append(1) or describe(*given, **named))
    docs = spark.createDataFrame([(1, "said twice in all"), (2, "said twice in all\nand once")], "doc_id long, text string")
    assert {tuple(r) for r in without_repeated_lines(docs).collect()} == {(1, "said twice in all", 0), (2, "and once", 1)}
    assert len(calls) == 1


def test_lines_unlike_all_others_take_no_part_in_comparisons(spark, monkeypatch):
    counts, compare = [], line_duplicates.candidate_groups
    monkeypatch.setattr(line_duplicates, "candidate_groups", lambda signed, nodes, share: counts.append(nodes.count()) or compare(signed, nodes, share))
    docs = spark.createDataFrame([(1, "Rain fell on the hills all night"), (2, "Seven boxes of oranges came by train")], "doc_id long, text string")
    assert {r["n_removed"] for r in without_repeated_lines(docs).collect()} == {0}
    assert counts == [0]
