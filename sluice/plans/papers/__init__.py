"""Research paper pipelines that load zipped JSON documents and extract authors and countries."""
