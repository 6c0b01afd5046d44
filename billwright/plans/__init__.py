"""Jobs bound to a landing folder: each takes a session and a folder and returns a DataFrame."""
