from pyspark.sql import functions as F

from orchard.operators.itemsets import split_basket
from orchard.sources import tables, text


def test_ratings_text_round_trip(spark, small, tmp_path):
    raw = tables.ratings(spark, small).where(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL")
    text.write_ratings(raw, str(tmp_path / "ratings"))
    back = text.read_ratings(spark, str(tmp_path / "ratings"))
    cols = ["user_id", "item_id", "rating", "ts"]
    assert sorted(back.collect()) == sorted(raw.select(*cols).collect())


def test_catalog_text_round_trip(spark, small, tmp_path):
    movies = tables.movies(spark, small).where(
        "genre_flags IS NOT NULL AND size(genre_flags) = 19 AND NOT contains(title, '|')")
    line = F.concat_ws("|", F.col("item_id").cast("string"), "title",
                       F.coalesce("release_date", F.lit("")),
                       F.coalesce("video_release", F.lit("")), F.coalesce("url", F.lit("")),
                       F.array_join(F.transform("genre_flags", lambda x: x.cast("string")), "|"))
    movies.select(line.alias("value")).write.option("encoding", "ISO-8859-1").text(
        str(tmp_path / "items"))
    back = text.read_catalog(spark, str(tmp_path / "items"), encoding="UTF-8")
    want = movies.select("item_id", "title", F.nullif("release_date", F.lit("")).alias("release_date"),
                         "genre_flags")
    assert sorted(back.select("item_id", "title", "release_date", "genre_flags").collect()) == \
        sorted(want.collect())


def test_tag_dictionary_skips_blank_lines(spark, small, tmp_path):
    g = tables.genres(spark, small)
    g.select(F.when(F.col("idx").isNull(), F.lit("")).otherwise(
        F.concat_ws("|", "tag", F.col("idx").cast("string"))).alias("value")).write.text(
        str(tmp_path / "genre"))
    back = text.read_tag_dictionary(spark, str(tmp_path / "genre"))
    assert sorted(back.collect()) == sorted(g.where("idx IS NOT NULL").collect())


def test_churn_csv_round_trip(spark, small, tmp_path):
    subs = tables.subscribers(spark, small)
    (subs.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "churn")))
    back = text.read_labeled_csv(spark, str(tmp_path / "churn"))
    assert back.columns == subs.columns
    # CSV cannot tell an empty field from a missing one: compare them as null
    # (both encode to 1.0 in the examples, so labels and features agree)
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)
    assert norm(back.collect()) == norm(subs.collect())


def test_basket_text_round_trip(spark, small, tmp_path):
    lines = tables.basket_lines(spark, small).select(split_basket("line").alias("items"))
    text.write_baskets(lines, str(tmp_path / "baskets"))
    back = text.read_baskets(spark, str(tmp_path / "baskets"))
    key = F.array_join("items", " ")
    assert sorted(r[0] for r in back.select(key).collect()) == \
        sorted(r[0] for r in lines.select(key).collect())


def test_event_log_csv_fields(spark, small, tmp_path):
    log = tables.shop_log(spark, small).select("logged_at", "store_code", "receipt_no",
                                               "member_id", "item_code")
    (log.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "log")))
    back = text.read_event_log(spark, str(tmp_path / "log"))
    assert back.columns == ["logged_at", "item_code"]
    # CSV writes nulls and empty strings alike, so compare non-empty fields
    key = lambda r: (r[0] or "", r[1] or "")
    assert sorted(map(key, back.collect())) == \
        sorted(map(key, log.select("logged_at", "item_code").collect()))


def test_malformed_rating_lines_fail_the_read(spark, tmp_path):
    import pytest
    # made-up malformed lines: a non-numeric id and a line missing its item field
    for name, body in [("bad_number", "x\t1\t3\t100\n"), ("short", "1\n")]:
        path = tmp_path / name
        path.mkdir()
        (path / "part.tsv").write_text(body)
        with pytest.raises(Exception):
            text.read_ratings(spark, str(path)).collect()


def test_latin1_catalog_is_decoded(spark, tmp_path):
    # made-up catalog line written in ISO-8859-1, as older catalog exports are
    folder = tmp_path / "items"
    folder.mkdir()
    flags = "|".join(["0"] * 18 + ["1"])
    line = f"7|Café Society (1995)|01-Jan-1995||http://example.org/7|{flags}\n"
    (folder / "part.txt").write_bytes(line.encode("iso-8859-1"))
    row = text.read_catalog(spark, str(folder), encoding="ISO-8859-1").first()
    assert row.item_id == 7 and row.title == "Café Society (1995)"
    assert row.video_release is None and row.genre_flags[-1] == 1 and len(row.genre_flags) == 19
