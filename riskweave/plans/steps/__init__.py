"""Individual steps of the larger jobs, each run over its full input table.

Use them to inspect intermediate results, such as how amounts were parsed or which transactions trigger a rule.
Spark prunes computation that a step's output columns don't need. Given the output directory of a previous run, a step
reuses the tables saved there.
"""
