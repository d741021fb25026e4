from roomflow.plans import publishing


def test_text_comes_back_as_it_was(spark, tmp_path):
    """Made-up texts that comma-separated files tend to spoil."""
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "with\r\nreturn", "  outer ", "", None, "\\", "ends\\", 'a\\"b', "'", "#x", "\t"]
    table = spark.createDataFrame([(1, k, t, [k], {"k": t}) for k, t in enumerate(texts)], "room_id long, k int, text string, list array<int>, map map<string, string>")
    back = publishing.write_text(table, str(tmp_path / "t")).orderBy("k").collect()
    assert [r.text for r in back] == texts
    assert (back[0].list, back[0].map) == ("[0]", '{"k":"a,b"}')


def test_empty_tables_have_a_header(spark, tmp_path):
    table = spark.createDataFrame([], "room_id long, text string")
    assert publishing.write_text(table, str(tmp_path / "t")).count() == 0
    assert "room_id,text" in "".join(f.read_text() for f in (tmp_path / "t").glob("*.csv"))


def test_publishing_again_gives_the_same_counts(spark, small_dir, tmp_path):
    first, second = (sorted(publishing.publish_result_tables(spark, small_dir, str(tmp_path)).collect()) for _ in range(2))
    assert first == second
    assert {r.table_name for r in first} <= set(publishing.TABLES)
    assert publishing.publications(spark, str(tmp_path)) == [(1, True), (2, True)]
    for name in publishing.TABLES:
        assert list((tmp_path / "publication-2" / name).glob("*.csv"))
