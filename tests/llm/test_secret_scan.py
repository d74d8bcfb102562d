"""Tests for secret detection and masking. All keys and passwords here are synthetic."""

import random

import pytest

from ripplekit.llm import jobs
from ripplekit.llm.randomness import ENCODINGS, infer_encoding, run_randomness_tests

_NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountBalanceByCustomerId",
    "AbstractSingletonProxyFactoryBean2",
    "usr/local/share/applications/editor",
    "how-to-train-a-language-model-in-2024",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2A1b2A1b2A1b2A1b2A1b2A1b2",
    "31415926535897932384626433832795",
    "-" * 40,
]


def _generate_keys(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def _format_secrets(secrets):
    return ",".join(":".join(map(str, secret)) for secret in secrets)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_strings_pass_randomness_tests(encoding):
    keys = _generate_keys(encoding, 40, 500)
    assert (
        sum(run_randomness_tests(key, encoding).p_ordinary < 0.05 for key in keys)
        >= 480
    )
    assert infer_encoding(ENCODINGS[encoding]) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    assert run_randomness_tests("0f0f0ff0f00f0ff00ff0f00f", "hex").uniformity > 30
    assert run_randomness_tests("08192a3b4c5d6e7f" * 2, "hex").runs > 30
    assert (
        run_randomness_tests(
            "0123456789abcdeffedcba9876543210", "hex"
        ).serial_correlation
        > 20
    )
