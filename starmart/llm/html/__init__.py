"""Main-content extraction from web pages, using a graphical model over each page's DOM tree."""
