-- Artist metric documents with stable ids: the JSON array [dt, artist_id, artist_name].
{snapshots}
{usage}
SELECT index_name, CAST(to_json(id_values) AS VARCHAR) AS doc_id, document
FROM documents WHERE index_name = 'artist_track_count_metrics'
