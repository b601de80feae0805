import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from claimlens.functions import labels, numeric


def test_parse_decimal_odd_cells(spark):
    cells = ["45", "45.0", "12.50", "37.110269", "1,234.56", "NA", "*", "-3.10", None, " 2.0", "37.115",
             "-3.105", ".5", "5.", "1e3", "12345678901.5", "", "  7  "]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = {r.s: (r.d, r.b, r.bad) for r in df.select(
        "s", numeric.parse_decimal(F.col("s")).alias("d"), numeric.parse_whole(F.col("s")).alias("b"),
        numeric.is_bad_number(F.col("s")).alias("bad")).collect()}
    assert got["45"][0] == Decimal("45.00") and got["45"][1] == 45
    assert got["37.110269"][0] == Decimal("37.11")
    assert got["37.115"][0] == Decimal("37.12")
    assert got["-3.105"][0] == Decimal("-3.11")
    assert got[" 2.0"][0] == Decimal("2.00")
    assert got["  7  "][1] == 7
    for bad in ["1,234.56", "NA", "*", ".5", "5.", "1e3", ""]:
        assert got[bad][0] is None and got[bad][2] is True, bad
    assert got[None] == (None, None, False)  # NULL is suppressed, not a bad cell
    # Too large for decimal(12,2): NULL, not an error, but still a plain decimal.
    assert got["12345678901.5"][0] is None and got["12345678901.5"][2] is False


def test_whole_number_rounds_half_away(spark):
    df = spark.createDataFrame([("45.5",), ("-45.5",), ("12.0",), ("0.49",)], "s string")
    got = [r.b for r in df.select(numeric.parse_whole(F.col("s")).alias("b")).collect()]
    assert got == [46, -46, 12, 0]


def _exact_round(num: Decimal, den: Decimal) -> Decimal:
    return (num / den).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_ratio_rounding_is_exact(spark):
    from decimal import getcontext

    getcontext().prec = 60
    rng = random.Random(7)
    pairs = [(Decimal("100.0000"), Decimal("20000.01")), (Decimal("-0.0050"), Decimal("1.00")),
             (Decimal("0.0049"), Decimal("1.00")), (Decimal("5.0000"), Decimal("-2.00"))]
    for _ in range(400):
        num = Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**4)
        den = Decimal(rng.choice([1, -1]) * rng.randint(1, 10**7)) / Decimal(100)
        pairs.append((num, den))
    df = spark.createDataFrame(pairs, "n decimal(35,4), d decimal(22,2)")
    rows = df.select("n", "d", numeric.round_half_away_ratio(F.col("n"), 4, F.col("d"), 2).alias("q")).collect()
    for r in rows:
        assert r.q == _exact_round(r.n, r.d), (r.n, r.d, r.q)
    zero = spark.createDataFrame([(Decimal("1.0000"), Decimal("0.00"))], "n decimal(35,4), d decimal(22,2)")
    assert zero.select(numeric.round_half_away_ratio(F.col("n"), 4, F.col("d"), 2)).first()[0] is None


def test_scaled_round_to_millions(spark):
    df = spark.createDataFrame([(Decimal("4999.9999"),), (Decimal("5000.0000"),), (Decimal("-5000.0000"),),
                                (Decimal("123456789.1234"),)], "x decimal(35,4)")
    got = [r[0] for r in df.select(numeric.scaled_round(F.col("x"), 6, 2)).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("123.46")]


def test_surrogate_key_matches_md5(spark):
    df = spark.createDataFrame([("1234567890", "99213", 2023), (None, "A0428", 2021)], "a string, b string, y int")
    got = [r.k for r in df.select(labels.surrogate_key(F.col("a"), F.col("b"), F.col("y")).alias("k")).collect()]
    assert got[0] == hashlib.md5(b"1234567890|99213|2023").hexdigest()
    assert got[1] == hashlib.md5(b"_null_|A0428|2021").hexdigest()


def test_provider_labels(spark):
    rows = [("I", "Smith", None, None, Decimal("3.5")), ("I", "Smith", "Ann", "B", Decimal("1.0")),
            ("O", None, None, None, Decimal("99.0")), ("i", "Org", "x", "y", None), (None, "Org", None, None, Decimal("10.0"))]
    df = spark.createDataFrame(rows, "e string, l string, f string, m string, r decimal(4,1)")
    out = df.select(
        labels.provider_name(F.col("e"), F.col("l"), F.col("f"), F.col("m")).alias("n"),
        labels.entity_type(F.col("e")).alias("t"),
        labels.provider_ruca_class(F.col("r")).alias("c"),
    ).collect()
    assert [r.n for r in out] == ["Smith,", "Smith, Ann B", "", "Org", "Org"]
    assert [r.t for r in out] == ["Individual", "Individual", "Organization", "Unknown", "Unknown"]
    assert [r.c for r in out] == ["Unknown", "Metropolitan", "Rural", "Unknown", "Rural"]


def test_hcpcs_category_and_level(spark):
    codes = ["A0428", "J1100", "99213", "0001U", "70450", "80053", "N1234", "a0428", "6999F", "Z9999", "1"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    out = {r.c: (r.cat, r.lvl) for r in df.select(
        "c", labels.hcpcs_category(F.col("c")).alias("cat"), labels.hcpcs_level(F.col("c")).alias("lvl")).collect()}
    assert out["A0428"] == ("Transportation & Medical Supplies", "Level II (HCPCS)")
    assert out["J1100"][0] == "Drugs & Biologics (Injectable)"
    assert out["99213"] == ("Evaluation, Management & Other", "Level I (CPT)")
    assert out["0001U"][0] == "Anesthesia"
    assert out["70450"][0] == "Radiology"
    assert out["80053"][0] == "Pathology & Lab (CPT)"
    assert out["6999F"][0] == "Surgery"
    assert out["N1234"][0] == "Other" and out["a0428"][0] == "Other" and out["Z9999"][0] == "Other"
    assert out["1"][0] == "Other"
