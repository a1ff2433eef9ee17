WITH runs AS {pinned_run}
SELECT provider_id, division FROM {run_divisions}
