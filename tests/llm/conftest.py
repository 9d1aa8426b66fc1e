import pytest

from tests import plan_rules


@pytest.fixture(autouse=True)
def scalable_plans():
    with plan_rules.only_scalable_writes():
        yield


@pytest.fixture
def without_python(monkeypatch):
    """Extend the plan checks to reject any query plan that runs Python on the executors."""
    monkeypatch.setitem(
        plan_rules.UNSCALABLE_PATTERNS, "runs Python", r"EvalPython|InPandas|InArrow"
    )
