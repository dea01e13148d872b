-- uses: logged_runs
FROM logged_runs
