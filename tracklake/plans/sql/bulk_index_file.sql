-- Bulk request text: the action line, a newline, then the document.
{snapshots}
{usage}
SELECT index_name, dt, '{"index":{"_index":"' || index_name || '"}}' || chr(10) || document AS line
FROM documents
