-- Each date's catalog snapshot, as it must read back from raw JSON.
{snapshots}
SELECT dt, id, name, popularity, available_markets, artists FROM catalog
