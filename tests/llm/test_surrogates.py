"""What counts as personal data, and how its surrogates look.  All people, numbers and addresses are made up for these tests."""

import re

import pytest

from tandem.llm import surrogates


def replaced(spark, texts, key="key"):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(rows, key).orderBy("doc_id").collect()]


def test_ordinary_numbers_stay(spark):
    texts = ["sold 12.345.678 of them", "100 000 200 people", "number 2345678901 of the list", "at 12:34:56 or 10:20", "std::vector a::b", "2026-01-10", "pages 100-200", "1 000 000 000"]
    assert replaced(spark, texts) == texts


@pytest.mark.parametrize(
    "entity",
    [
        "3782 822463 10005", "378282246310005", "123-45-6789", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a",
        "call 2345678901", "Telefon: 2345678", "(743) 555-3824", "743-555-3824", "743 555 3824", "020 7946 0958", "+1 (743) 555-3824",
    ],
)
def test_numbers_and_addresses_are_replaced_in_their_format(spark, entity):
    text = f"see {entity} there"
    (new,) = replaced(spark, [text])
    shape = lambda t: re.sub(r"[0-9a-f]" if ":" in entity and "T" not in entity else r"\d", "0", t[4:-6])
    assert new != text and shape(new) == shape(text) and not re.search(re.escape(re.sub(r"^\D+", "", entity)), new)


def test_names_in_any_script(spark):
    names = ["Παπαδόπουλος", "Щербаков", "Müller", "Łęcki", "Հակոբյան"]
    texts = [f"Dr. {name} came. {name} left." for name in names] + ["Wei Zhang spoke", "write to jürgen@firma.de now"]
    new = replaced(spark, texts)
    for name, text in zip(names, new):
        found = re.fullmatch(r"Dr\. (\w+) came\. (\w+) left\.", text)
        assert found[1] == found[2] and len(found[1]) == len(name)
        assert sum(a == b for a, b in zip(found[1], name)) < len(name) / 2
    assert "Wei" not in new[5] and "Zhang" not in new[5]
    assert re.fullmatch(r"write to \w{6}@\w{5}\.de now", new[6]) and "rgen" not in new[6]


def test_one_known_name_does_not_give_the_others_away(spark):
    names = surrogates.GIVEN_NAMES["Latin, female"]
    steps = set()
    for key in ("a", "b"):
        new = [text.split()[0] for text in replaced(spark, [f"{name} Keller" for name in names], key)]
        assert sorted(new) == sorted(names) and all(a != b for a, b in zip(names, new))
        steps |= {(names.index(b) - i) % len(names) for i, b in enumerate(new)}
    assert len(steps) > len(names) / 3
