"""The SQL functions agree with the DataFrame expressions they mirror."""

from tandem.functions.scoring import g2_score
from tandem.functions.sql import register_sql_functions
from tandem.functions.text import entry_line_fields, pair_line_fields, tokenize


def test_sql_functions_match_column_expressions(spark):
    register_sql_functions(spark, prefix="t_")
    # Made-up lines with tabs, no-break spaces, doubled and trailing white space.
    values = ["a b c", "a  b", " a b", "a\tb c", "a b c ", "", "   ", "p\x0ba\x0cb\r", "x y\t \n"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    df.createOrReplaceTempView("sql_fn_lines")
    got = spark.sql(
        "SELECT value, t_pair_fields(value) AS p, t_entry_fields(value) AS e, t_text_tokens(value) AS t FROM sql_fn_lines"
    ).collect()
    exp = df.select(
        "value",
        pair_line_fields("value").alias("p"),
        entry_line_fields("value").alias("e"),
        tokenize("value").alias("t"),
    ).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))
    cells = spark.createDataFrame([(1, 0, 0, 1), (110, 2442, 111, 29114), (0, 0, 0, 0), (5, 0, 0, 0)], "a long, b long, c long, d long")
    cells.createOrReplaceTempView("sql_fn_cells")
    sql = [r[0] for r in spark.sql("SELECT t_g2(a, b, c, d) FROM sql_fn_cells").collect()]
    api = [r[0] for r in cells.select(g2_score("a", "b", "c", "d")).collect()]
    assert sql == api == [2.77258872, 270.72187694, 0.0, 0.0]
