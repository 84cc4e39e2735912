"""Reading landed claim lines and writing the job outputs."""
