"""The event project and its jobs, each a function of a session and a source folder."""
