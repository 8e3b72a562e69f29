"""DataFrame-to-DataFrame operators: measures, the level-wise miner, candidate
steps, containment support, rules, pair counts, recommendations and reports."""
