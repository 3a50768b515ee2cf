import random
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from broadsheet.functions.dates import MONTHS, epoch_day, parse_date, second_of_day
from broadsheet.operators.cleaning import encode_dates
from tests.support import evaluate_expression, rows, settings


def encode_date_texts(frame, texts, **options):
    encoded_df = encode_dates(
        frame(enumerate(texts), "i int, day string"), ["day"], **options
    )
    return [value for _, value in rows(encoded_df)]


def test_date_format_variants_encode_to_same_month(frame):
    days = ["12MAR12", "12mar12", " 1MAR12", "12MAR2012", "12March12"]
    texts = [f"{day}:00:00:00" for day in days] + ["12MAR12:0:0:0 or so"]
    assert encode_date_texts(frame, texts) == [1346] * len(texts)


def test_unparseable_dates_encode_to_zero(frame):
    texts = [
        None,
        "",
        "NA",
        "12MAR12",
        "12XXX12:0:0:0",
        "12MAR012:0:0:0",
        "x12MAR12:0:0:0",
    ]
    assert encode_date_texts(frame, texts) == [0] * len(texts)


def test_two_digit_years_respect_century_start(frame):
    texts = ["03OCT98:00:00:00", "01JAN50:00:00:00", "01JAN49:00:00:00"]
    assert encode_date_texts(frame, texts) == [1185, 600, 1788]
    assert encode_date_texts(frame, texts, century_start=1920) == [1185, 600, 588]


def test_encode_dates_accepts_custom_rule(frame):
    texts = ["31DEC69:01:02:03", "junk"]
    assert encode_date_texts(frame, texts, rule=epoch_day) == [-1, 0]
    assert encode_date_texts(frame, texts, rule=second_of_day) == [3723, 0]
    assert encode_date_texts(frame, texts, rule=lambda timestamp: lit(7)) == [7, 0]


def test_out_of_range_fields_roll_over_regardless_of_time_zone(spark, frame):
    rng = random.Random(2)
    texts = ["10MAR24:02:30:00"]
    expected = [datetime(2024, 3, 10, 2, 30)]
    for _ in range(500):
        year = rng.randrange(1000, 9000)
        month = rng.randrange(12)
        day, hour, minute, second = (rng.randrange(100) for _ in range(4))
        texts.append(f"{day}{MONTHS[month]}{year}:{hour}:{minute}:{second}")
        offset = timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)
        expected.append(datetime(year, month + 1, 1) + offset)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(frame, texts, parse_date("text")) == expected
