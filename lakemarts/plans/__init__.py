"""The reports, the marts built from them, and the runnable jobs.

* :mod:`lakemarts.plans.reports` - the five report definitions;
* :mod:`lakemarts.plans.marts` - building, publishing and refreshing the marts;
* :mod:`lakemarts.plans.mart_jobs` - mart and report jobs;
* :mod:`lakemarts.plans.breakdowns` - grouped breakdowns of single raw tables;
* :mod:`lakemarts.plans.lookups` - join views of the raw tables;
* :mod:`lakemarts.plans.row_views` - scans, projections, derived columns, sorts;
* :mod:`lakemarts.plans.lake_jobs` - copies, sinks, previews and catalog registration.

Every job is a function ``(spark, lake_root) -> DataFrame``.
"""
