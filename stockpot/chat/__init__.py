"""Chat log processing: commands, dialogs, requests and usage metrics."""
