"""Data-quality audits of the raw tables.

The parse audits group raw text first and parse each distinct value once: the
partial aggregation collapses repeated text on the map side, so the regular
expressions run on the distinct values only, not on every line.  Counting
checks pre-aggregate per key before any join, so a join never sees more than
one row per athlete id or committee code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import bios as bio_fn
from podium.functions import results as result_fn
from podium.operators.cleaning import clean_bio_columns, clean_result_columns
from podium.plans.tables import sql_over_clean_tables
from podium.schemas import RAW_RESULTS_COLUMNS
from podium.sources.parquet import RawTables


def _value_counts(values: DataFrame, name: str) -> DataFrame:
    return values.groupBy(F.col(name)).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- parse audits


def position_parse(raw_results: DataFrame) -> DataFrame:
    """Each distinct position text with its place, tie flag and number of lines."""
    counts = _value_counts(raw_results.select(F.col("Pos").alias("pos")), "pos")
    pos = F.col("pos")
    return counts.select("pos", result_fn.place(pos).alias("place"),
                         result_fn.tied(pos).alias("tied"), "rows")


def medal_value_audit(raw_results: DataFrame) -> DataFrame:
    """Each distinct medal text with its rank (Gold 1, Silver 2, Bronze 3) and lines."""
    counts = _value_counts(raw_results.select(F.col("Medal").alias("medal")), "medal")
    return counts.select("medal", result_fn.medal_value(F.col("medal")).alias("medal_value"),
                         "rows")


def games_year_type(raw_results: DataFrame) -> DataFrame:
    """Each distinct edition text with its year, season and number of lines."""
    counts = _value_counts(raw_results.select(F.col("Games").alias("games")), "games")
    games = F.col("games")
    return counts.select("games", result_fn.games_year(games).alias("year"),
                         result_fn.games_type(games).alias("type"), "rows")


def athlete_name(raw_bios: DataFrame) -> DataFrame:
    """Each distinct used-name text with its display name and number of rows."""
    counts = _value_counts(raw_bios.select(F.col("Used_name").alias("used_name")), "used_name")
    return counts.select("used_name", bio_fn.display_name(F.col("used_name")).alias("name"),
                         "rows")


def measurements_parse(raw_bios: DataFrame) -> DataFrame:
    """Each distinct measurements text with its height, weight and number of rows."""
    counts = _value_counts(raw_bios.select(F.col("Measurements").alias("measurements")),
                           "measurements")
    m = F.col("measurements")
    return counts.select("measurements", bio_fn.height_cm(m).alias("height_cm"),
                         bio_fn.weight_kg(m).alias("weight_kg"), "rows")


def date_parse(raw_bios: DataFrame) -> DataFrame:
    """Each distinct Born or Died text with its date text, date and occurrences.

    Both columns come from one scan: each row is exploded into its two texts.
    """
    texts = raw_bios.select(F.explode(F.array("Born", "Died")).alias("raw_text"))
    counts = _value_counts(texts, "raw_text")
    text = F.col("raw_text")
    return counts.select("raw_text", bio_fn.date_text(text).alias("date_text"),
                         bio_fn.text_to_date(text).alias("date_value"), "rows")


def birthplace_parse(raw_bios: DataFrame) -> DataFrame:
    """Each distinct Born text with its birth city, region, country and rows."""
    counts = _value_counts(raw_bios.select(F.col("Born").alias("born")), "born")
    born = F.col("born")
    return counts.select("born", bio_fn.birth_city(born).alias("born_city"),
                         bio_fn.birth_region(born).alias("born_region"),
                         bio_fn.birth_country(born).alias("born_country"), "rows")


# ---------------------------------------------------------------- quality profile

# Clean column and the raw column it comes from.
RESULT_SOURCES = {"year": "Games", "type": "Games", "place": "Pos"}
BIO_SOURCES = {
    "name": "Used_name",
    "height_cm": "Measurements",
    "weight_kg": "Measurements",
    "born_date": "Born",
    "born_city": "Born",
    "born_region": "Born",
    "born_country": "Born",
    "died_date": "Died",
}


def _lost_counts(raw: DataFrame, clean: list[Column], sources: dict[str, str]) -> DataFrame:
    """One aggregate row per table, unpivoted to (column_name, source_filled, lost)."""
    staged = raw.select(*sorted(set(sources.values())), *clean)
    types = dict(staged.dtypes)
    measures = []
    for name, source in sources.items():
        value = F.col(name)
        empty = value.isNull() | (value == "") if types[name] == "string" else value.isNull()
        filled = F.col(source).isNotNull()
        measures.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.when(filled, 1)).alias("source_filled"),
            F.count(F.when(filled & empty, 1)).alias("lost"),
        ))
    row = staged.agg(F.array(*measures).alias("m"))
    return row.select(F.explode("m").alias("m")).select("m.*")


def parse_quality_profile(raw_results: DataFrame, raw_bios: DataFrame) -> DataFrame:
    """Per cleaned column, rows with a raw value that the cleaning turned into NULL or ''."""
    return _lost_counts(raw_results, clean_result_columns(raw_results), RESULT_SOURCES) \
        .unionByName(_lost_counts(raw_bios, clean_bio_columns(raw_bios), BIO_SOURCES))


# ---------------------------------------------------------------- duplicates and orphans


def duplicate_result_rows(raw_results: DataFrame) -> DataFrame:
    """Result lines present more than once (all nine columns equal), with copies.

    Lines are dealt by their values before they are counted.  Hardly any line has copies, so counting
    first would make each task hold nearly all lines of the file it reads.
    """
    cols = list(RAW_RESULTS_COLUMNS)
    return (raw_results.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_bio_ids(raw_bios: DataFrame) -> DataFrame:
    """Athlete ids with several biography rows: rows and distinct versions.

    Exact copies are collapsed first (grouping treats NULLs as equal), then the
    versions are counted per id; both steps are hash aggregations with partial
    combine, so one athlete with very many rows never lands whole in one task.
    """
    versions = raw_bios.groupBy(*raw_bios.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("athlete_id")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def results_without_bio(raw_results: DataFrame, raw_bios: DataFrame) -> DataFrame:
    """Athlete ids of result lines that have no biography, with their line counts."""
    lines = raw_results.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("result_rows"))
    ids = raw_bios.select("athlete_id").distinct()
    return lines.join(ids, "athlete_id", "left_anti")


def athletes_without_results(raw_results: DataFrame, raw_bios: DataFrame) -> DataFrame:
    """Athletes with a biography but no result line at all, with their biography rows."""
    rows = raw_bios.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("bio_rows"))
    ids = raw_results.select("athlete_id").distinct()
    return rows.join(ids, "athlete_id", "left_anti")


def unknown_committee_codes(raw_results: DataFrame, committees: DataFrame) -> DataFrame:
    """Committee codes of result lines that the committee list lacks (exact match)."""
    lines = raw_results.groupBy(F.col("NOC").alias("noc")).agg(
        F.count(F.lit(1)).alias("result_rows"))
    known = committees.select(F.col("NOC").alias("_known"))
    return lines.join(known, lines["noc"] == known["_known"], "left_anti")


# ---------------------------------------------------------------- summary


def _rows_matched(counts: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Per-key counts marked with whether the key appears in ``known`` (a left join)."""
    keys = known.select(F.col(known_key).alias("_known_key")).distinct() \
        .withColumn("_known", F.lit(True))
    return counts.join(keys, counts[key] == keys["_known_key"], "left")


def validation_summary(raw_results: DataFrame, raw_bios: DataFrame,
                       committees: DataFrame) -> DataFrame:
    """One row per data-quality check: check, violations, checked_rows.

    Lines are counted once as whole rows, once per athlete and once per committee code, and
    biographies once per athlete.  Each grouping yields all checks that it can
    answer, so no check needs a scan of its own.
    """
    one = F.count(F.lit(1))
    games, pos = F.col("Games"), F.col("Pos")

    def summary(df: DataFrame, **checks) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("check"),
                         *[F.coalesce(value, F.lit(0)).cast("bigint").alias(label)
                           for value, label in zip(pair, ("violations", "checked_rows"),
                                                   strict=True)])
                for name, pair in checks.items()]
        return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    copies = raw_results.repartition(*raw_results.columns).groupBy(*raw_results.columns).agg(
        one.alias("c"))
    lines = raw_results.groupBy("athlete_id").agg(one.alias("lines"))
    bios = raw_bios.groupBy(F.col("athlete_id").alias("_bio_id")).agg(one.alias("bios"))
    athletes = lines.join(bios, F.col("athlete_id") == F.col("_bio_id"), "full")
    codes = raw_results.groupBy("NOC").agg(
        one.alias("c"),
        F.count(F.when(games.isNotNull() & result_fn.games_year(games).isNull(), 1)).alias("games"),
        F.count(F.when(pos.isNotNull() & result_fn.place(pos).isNull(), 1)).alias("positions"))
    known = committees.select(F.col("NOC").alias("_code")).distinct()
    codes = codes.join(known, F.col("NOC") == F.col("_code"), "left")
    c = F.col("c")
    return (
        summary(copies, duplicate_result_rows=(F.sum(c - 1), F.sum(c)))
        .unionByName(summary(
            athletes,
            repeated_bio_ids=(F.sum(F.col("bios") - 1), F.sum("bios")),
            results_without_bio=(F.sum(F.when(F.col("bios").isNull(), F.col("lines"))),
                                 F.sum("lines"))))
        .unionByName(summary(
            codes,
            unknown_committee_codes=(F.sum(F.when(F.col("_code").isNull(), c)), F.sum(c)),
            unparsed_games=(F.sum("games"), F.sum(c)),
            unparsed_positions=(F.sum("positions"), F.sum(c))))
    )


# ---------------------------------------------------------------- jobs


def run_position_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_parse(RawTables(spark, source_dir).raw_results)


def run_medal_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct medal text with its rank (Gold 1, Silver 2, Bronze 3) and lines."""
    return medal_value_audit(RawTables(spark, source_dir).raw_results)


def run_games_year_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return games_year_type(RawTables(spark, source_dir).raw_results)


def run_athlete_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return athlete_name(RawTables(spark, source_dir).raw_bios)


def run_measurements_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return measurements_parse(RawTables(spark, source_dir).raw_bios)


def run_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_parse(RawTables(spark, source_dir).raw_bios)


def run_birthplace_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return birthplace_parse(RawTables(spark, source_dir).raw_bios)


def run_parse_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return parse_quality_profile(t.raw_results, t.raw_bios)


def run_duplicate_result_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_result_rows(RawTables(spark, source_dir).raw_results)


def run_duplicate_bio_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_bio_ids(RawTables(spark, source_dir).raw_bios)


def run_results_without_bio(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return results_without_bio(t.raw_results, t.raw_bios)


def run_athletes_without_results(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return athletes_without_results(t.raw_results, t.raw_bios)


def run_unknown_committee_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return unknown_committee_codes(t.raw_results, t.committees)


def run_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return validation_summary(t.raw_results, t.raw_bios, t.committees)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables stating what each audit returns.

_DATE = r"regexp_extract(raw_text, '\d{1,2} [A-Za-z]+ \d{4}', 0)"
_BIRTHPLACE = r"regexp_extract(born, 'in ([\w\p{L}\s()-]+), ([\w\p{L}\s-]+) \((\w+)\)', GROUP)"

POSITION_PARSE_SQL = (
    r"SELECT Pos AS pos, TRY_CAST(regexp_extract(Pos, '(\d+)', 1) AS INTEGER) AS place,"
    " contains(Pos, '=') AS tied, count(*) AS rows FROM event_results GROUP BY Pos")

MEDAL_VALUE_SQL = (
    "SELECT Medal AS medal, CASE Medal WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2"
    " WHEN 'Bronze' THEN 3 END AS medal_value, count(*) AS rows"
    " FROM event_results GROUP BY Medal")

GAMES_YEAR_TYPE_SQL = (
    r"SELECT Games AS games,"
    r" TRY_CAST(regexp_extract(Games, '(\d{4}) (Summer|Winter)', 1) AS INTEGER) AS year,"
    r" regexp_extract(Games, '(\d{4}) (Summer|Winter)', 2) AS type, count(*) AS rows"
    " FROM event_results GROUP BY Games")

ATHLETE_NAME_SQL = (
    "SELECT Used_name AS used_name, replace(Used_name, '•', ' ') AS name, count(*) AS rows"
    " FROM athlete_bios GROUP BY Used_name")

MEASUREMENTS_PARSE_SQL = (
    "SELECT Measurements AS measurements,"
    " TRY_CAST(replace(string_split(Measurements, '/')[1], ' cm', '') AS DOUBLE) AS height_cm,"
    " TRY_CAST(replace(string_split(Measurements, '/')[2], ' kg', '') AS DOUBLE) AS weight_kg,"
    " count(*) AS rows FROM athlete_bios GROUP BY Measurements")

DATE_PARSE_SQL = (
    "SELECT raw_text, " + _DATE + " AS date_text,"
    " CAST(coalesce(try_strptime(" + _DATE + ", '%d %B %Y'),"
    " try_strptime(" + _DATE + ", '%d %b %Y')) AS TIMESTAMP) AS date_value,"
    " count(*) AS rows FROM (SELECT Born AS raw_text FROM athlete_bios"
    " UNION ALL SELECT Died FROM athlete_bios) GROUP BY raw_text")

BIRTHPLACE_PARSE_SQL = (
    "SELECT born, " + _BIRTHPLACE.replace("GROUP", "1") + " AS born_city, "
    + _BIRTHPLACE.replace("GROUP", "2") + " AS born_region, " + _BIRTHPLACE.replace("GROUP", "3")
    + " AS born_country, count(*) AS rows FROM (SELECT Born AS born FROM athlete_bios)"
    " GROUP BY born")

PARSE_QUALITY_PROFILE_SQL = sql_over_clean_tables(
    "SELECT * FROM ("
    " SELECT 'year' AS column_name, count(g) AS source_filled,"
    "  count(*) FILTER (WHERE g IS NOT NULL AND year IS NULL) AS lost"
    "  FROM (SELECT Games AS g, TRY_CAST(regexp_extract(Games, '(\\d{4}) (Summer|Winter)', 1)"
    "  AS INTEGER) AS year FROM event_results)"
    " UNION ALL SELECT 'type', count(g), count(*) FILTER (WHERE g IS NOT NULL AND"
    "  (t IS NULL OR t = '')) FROM (SELECT Games AS g,"
    "  regexp_extract(Games, '(\\d{4}) (Summer|Winter)', 2) AS t FROM event_results)"
    " UNION ALL SELECT 'place', count(p), count(*) FILTER (WHERE p IS NOT NULL AND"
    "  TRY_CAST(regexp_extract(p, '(\\d+)', 1) AS INTEGER) IS NULL)"
    "  FROM (SELECT Pos AS p FROM event_results)"
    " UNION ALL SELECT 'name', count(r.Used_name), count(*) FILTER (WHERE r.Used_name"
    "  IS NOT NULL AND (c.name IS NULL OR c.name = ''))"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'height_cm', count(r.Measurements), count(*) FILTER (WHERE"
    "  r.Measurements IS NOT NULL AND c.height_cm IS NULL)"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'weight_kg', count(r.Measurements), count(*) FILTER (WHERE"
    "  r.Measurements IS NOT NULL AND c.weight_kg IS NULL)"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'born_date', count(r.Born), count(*) FILTER (WHERE"
    "  r.Born IS NOT NULL AND c.born_date IS NULL)"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'born_city', count(r.Born), count(*) FILTER (WHERE"
    "  r.Born IS NOT NULL AND (c.born_city IS NULL OR c.born_city = ''))"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'born_region', count(r.Born), count(*) FILTER (WHERE"
    "  r.Born IS NOT NULL AND (c.born_region IS NULL OR c.born_region = ''))"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'born_country', count(r.Born), count(*) FILTER (WHERE"
    "  r.Born IS NOT NULL AND (c.born_country IS NULL OR c.born_country = ''))"
    "  FROM athlete_bios r POSITIONAL JOIN bios c"
    " UNION ALL SELECT 'died_date', count(r.Died), count(*) FILTER (WHERE"
    "  r.Died IS NOT NULL AND c.died_date IS NULL)"
    "  FROM athlete_bios r POSITIONAL JOIN bios c)")

DUPLICATE_RESULT_ROWS_SQL = (
    "SELECT Games, Discipline, Event, \"As\", athlete_id, NOC, Team, Pos, Medal,"
    " count(*) AS copies FROM event_results"
    " GROUP BY Games, Discipline, Event, \"As\", athlete_id, NOC, Team, Pos, Medal"
    " HAVING count(*) > 1")

DUPLICATE_BIO_IDS_SQL = (
    "SELECT athlete_id, sum(c)::BIGINT AS rows, count(*) AS versions FROM ("
    " SELECT athlete_id, count(*) AS c FROM athlete_bios GROUP BY athlete_id, Sex,"
    " Used_name, Full_name, Born, Died, NOC, Measurements, Affiliations, Nick_petnames)"
    " GROUP BY athlete_id HAVING sum(c) > 1")

RESULTS_WITHOUT_BIO_SQL = (
    "SELECT athlete_id, count(*) AS result_rows FROM event_results r"
    " WHERE NOT EXISTS (SELECT 1 FROM athlete_bios b WHERE b.athlete_id = r.athlete_id)"
    " GROUP BY athlete_id")

ATHLETES_WITHOUT_RESULTS_SQL = (
    "SELECT athlete_id, count(*) AS bio_rows FROM athlete_bios b"
    " WHERE NOT EXISTS (SELECT 1 FROM event_results r WHERE r.athlete_id = b.athlete_id)"
    " GROUP BY athlete_id")

UNKNOWN_COMMITTEE_CODES_SQL = (
    "SELECT NOC AS noc, count(*) AS result_rows FROM event_results r"
    " WHERE NOT EXISTS (SELECT 1 FROM noc_regions c WHERE c.NOC = r.NOC)"
    " GROUP BY NOC")

VALIDATION_SUMMARY_SQL = (
    "WITH n AS (SELECT count(*) AS n FROM event_results)"
    " SELECT 'duplicate_result_rows' AS check, (SELECT count(*) FROM event_results)"
    "  - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_results)) AS violations,"
    "  (SELECT n FROM n) AS checked_rows"
    " UNION ALL SELECT 'repeated_bio_ids', (SELECT count(*) FROM athlete_bios)"
    "  - (SELECT count(*) FROM (SELECT DISTINCT athlete_id FROM athlete_bios)),"
    "  (SELECT count(*) FROM athlete_bios)"
    " UNION ALL SELECT 'results_without_bio', (SELECT count(*) FROM event_results r"
    "  WHERE NOT EXISTS (SELECT 1 FROM athlete_bios b WHERE b.athlete_id = r.athlete_id)),"
    "  (SELECT n FROM n)"
    " UNION ALL SELECT 'unknown_committee_codes', (SELECT count(*) FROM event_results r"
    "  WHERE NOT EXISTS (SELECT 1 FROM noc_regions c WHERE c.NOC = r.NOC)), (SELECT n FROM n)"
    " UNION ALL SELECT 'unparsed_games', (SELECT count(*) FROM event_results WHERE Games"
    "  IS NOT NULL AND NOT regexp_matches(Games, '(\\d{4}) (Summer|Winter)')), (SELECT n FROM n)"
    " UNION ALL SELECT 'unparsed_positions', (SELECT count(*) FROM event_results WHERE Pos"
    "  IS NOT NULL AND TRY_CAST(regexp_extract(Pos, '(\\d+)', 1) AS INTEGER) IS NULL),"
    "  (SELECT n FROM n)")
