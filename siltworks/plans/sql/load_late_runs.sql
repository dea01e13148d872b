-- uses: logged_runs
-- The order of delivery leaves no trace.
FROM logged_runs
