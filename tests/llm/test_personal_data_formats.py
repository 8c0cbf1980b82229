"""Formats of personal data that surrogates replace."""

import re
from ipaddress import ip_address

import pytest

from spendmap.llm.personal_data import Surrogates, luhn_digit

MAKE = Surrogates("key")


# Made-up numbers, addresses and names.
@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("card 2223003122003222 ok", "2223003122003222"),
        ("card 2720 9900 0000 0007 ok", "2720 9900 0000 0007"),
        ("from 2001:db8::8a2e:370:7334: refused", "2001:db8::8a2e:370:7334"),
        ("at [2001:0DB8:0:0:0:0:0:12]:80", "2001:0DB8:0:0:0:0:0:12"),
        ("via ::ffff:10.20.30.40.", "::ffff:10.20.30.40"),
        ("ruf 030 1234567 an", "030 1234567"),
        ("(030) 123 45 67", "(030) 123 45 67"),
        ("au 01 23 45 67 89.", "01 23 45 67 89"),
        ("call 020 7946 0958", "020 7946 0958"),
        ("call 212 555 0188", "212 555 0188"),
        ("Phone: 555-0188", "555-0188"),
        ("Yesterday Sandra Miller left", "Sandra Miller"),
        ("Here John F. Kennedy spoke", "John F. Kennedy"),
        ("my name is Thandiwe Nkosi", "Thandiwe Nkosi"),
    ],
)
def test_value_is_replaced_in_its_format(text, value):
    made, found = MAKE.replace(text)
    assert [original for _, original, _ in found] == [value]
    new = found[0][2]
    assert made == text.replace(value, new) and new != value
    if found[0][0] == "card":
        digits = re.sub(r"\D", "", new)
        assert 2221 <= int(digits[:4]) <= 2720 and luhn_digit(digits[:-1]) == int(digits[-1])
    if found[0][0] == "address 6":
        assert ip_address(new).version == 6 and len(new) >= len(value) - 9


def test_one_address_has_one_surrogate_in_every_notation():
    forms = ["2001:db8::12", "2001:DB8::12", "2001:0db8:0:0:0:0:0:12", "2001:0db8:0000:0000:0000:0000:0000:0012"]
    assert len({ip_address(MAKE.replace(form)[0]) for form in forms}) == 1


def test_other_numbers_and_code_stay():
    text = "05/2024, 01-02-2024, 10:30:45, std::vector<a::b>, 0.5 12345, 2223003122003223, 2100 0000 0000 0005, New York"
    assert MAKE.replace(text) == (text, [])
