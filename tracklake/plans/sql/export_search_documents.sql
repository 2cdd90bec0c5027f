-- One index document per row of both usage tables, stamped with the import time.
{snapshots}
{usage}
SELECT index_name, dt, document FROM documents
