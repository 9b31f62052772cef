"""Read Spark SQL metrics from executed query plans."""


def collect_with_metric(df, metric_name):
    """Return the collected rows and the metric's value from each plan node that reports it."""

    def iter_metric_values(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_metric_values(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_metric_values(node.plan())
        elif node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        for n in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(n))

    return df.collect(), list(
        iter_metric_values(df._jdf.queryExecution().executedPlan())
    )
