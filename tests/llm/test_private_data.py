"""The exact kinds of personal data against plain matching. All values are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import private_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


def base_spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    spans = rows.select("id", private_data.base_spans(F.col("text")).alias("s")).orderBy("id").collect()
    return [[(x.kind, x.start, x.end) for x in r.s] for r in spans]


def test_addresses_with_a_zero_are_found(spark):
    texts = ["at 127.0.0.1 or 10.0.0.1.", "000.0.00.255", "0.0.0.0", "256.0.0.1 and 1.2.3.2550", "1.2.3.4.5.6.7.8"]
    assert base_spans(spark, texts) == [[("ip", 3, 12), ("ip", 16, 24)], [("ip", 0, 12)], [("ip", 0, 7)], [], [("ip", 0, 7), ("ip", 8, 15)]]


@pytest.mark.parametrize("alphabet", ["0.12 5", "0123456789.", "01.-+ (5)", "a@.b-0 %", "4 012-"])
def test_exact_kinds_equal_plain_matching(spark, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(1500)]
    assert base_spans(spark, texts) == [plain_spans(t) for t in texts]
