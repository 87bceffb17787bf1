SELECT * FROM raw_localities WHERE locality NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
