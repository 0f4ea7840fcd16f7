import ipaddress
import random

import pytest

from quayside.functions.addresses import network_of
from tests.support import evaluate_column_function


def test_network_of_returns_canonical_cidr(spark):
    expected = {
        "192.0.2.77": "192.0.2.0/24",
        "2001:0DB8:0001:ffff::1": "2001:db8:1::/48",
        "192.0.2.256": None,
        None: None,
    }
    assert evaluate_column_function(spark, network_of, expected) == expected


@pytest.mark.parametrize("bits", [(24, 48), (19, 77), (32, 128), (0, 0)])
def test_network_of_matches_ipaddress_module_on_random_input(spark, bits):
    def compute_expected_network(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        return str(
            ipaddress.ip_network(
                (address.packed, bits[address.version == 6]), strict=False
            )
        )

    rng = random.Random(3)
    hextets = ["0"] * 9 + ["", "", "0001", "fFfE", "a0", "b", "12345", "g"]
    suffixes = [""] * 9 + [":192.0.2.7", ":1.2.3", "%eth0", "\n"]
    texts = [
        ":".join(rng.choices(hextets, k=rng.randint(1, 9))) + rng.choice(suffixes)
        for _ in range(5_000)
    ]
    texts += [
        "::",
        "203.0.113.255",
        "0.0.0.0",
        "01.2.3.4",
        "1.2.3.4%0",
        "1.2.3.4.5",
        " 1.2.3.4",
    ]
    expected = {text: compute_expected_network(text) for text in texts}
    assert (
        evaluate_column_function(spark, lambda col: network_of(col, *bits), expected)
        == expected
    )
