"""Query plan checks that apply to all training-data queries."""


def test_plans_have_no_cross_joins_global_windows_or_row_wise_udfs(sample_runs):
    violations = {
        query.__name__: future.result().plan_faults()
        for query, future in sample_runs.items()
    }
    assert len(violations) == 9 and not any(violations.values()), violations
