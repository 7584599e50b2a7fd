"""Main content extraction for web pages: ``blocks`` parses the HTML, and ``extraction`` selects content by tag path."""
