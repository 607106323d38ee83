"""Tail probabilities against closed forms and published table values."""

from __future__ import annotations

import math

import pytest

from vigil.functions.stats import chi2_sf, kolmogorov_sf


@pytest.mark.parametrize("x", [0.5, 1.0, 3.7, 10.0, 42.0])
def test_chi2_even_dof_closed_forms(x):
    # For 2 and 4 degrees of freedom the upper tail has closed forms.
    assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
    assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-12)


def test_chi2_table_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 3) == 1.0


def test_kolmogorov_table_values():
    # Critical values of the Kolmogorov distribution: P(K > 1.3581) = 0.05, P(K > 1.2238) = 0.10.
    assert kolmogorov_sf(1.3580986393225505) == pytest.approx(0.05, abs=1e-9)
    assert kolmogorov_sf(1.2238478702170825) == pytest.approx(0.10, abs=1e-9)
    assert kolmogorov_sf(0.0) == 1.0


def test_kolmogorov_forms_agree_at_the_switch():
    # Both series represent the same function; they must meet where the code switches.
    x = 1.18
    alt = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * x * x) for j in range(1, 200))
    theta = 1 - math.sqrt(2 * math.pi) / x * sum(math.exp(-((2 * j - 1) ** 2) * math.pi ** 2 / (8 * x * x))
                                                 for j in range(1, 50))
    assert alt == pytest.approx(theta, abs=1e-12)
    assert kolmogorov_sf(x - 1e-9) == pytest.approx(kolmogorov_sf(x + 1e-9), abs=1e-7)
