"""Jobs over a lake directory, each taking a session and the directory."""
