"""Text processing jobs for documents and web pages."""
